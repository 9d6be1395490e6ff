"""Data quality checks and monitors that catch source issues before they reach reports."""
