"""Sketches and samples: approximate results with known error, at a fraction of the cost of exact queries."""
