"""Incremental loads that apply new deliveries and updates to existing tables."""
