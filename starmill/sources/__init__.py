"""Readers and writers for CSV files, data lake zones, versioned tables, catalog tables and scratch space."""
