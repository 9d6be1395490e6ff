"""Generic data quality utilities: checks, quality gates, declarative constraints and profiling."""
