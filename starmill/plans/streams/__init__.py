"""Streaming jobs replayed over historical data."""
