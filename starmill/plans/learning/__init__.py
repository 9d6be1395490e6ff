"""Machine learning models trained on sales data."""
