"""Domain-agnostic DataFrame operators. All produce exact results and handle heavily skewed keys."""
