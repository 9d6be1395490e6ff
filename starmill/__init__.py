"""Dimensional ETL on Spark: build, validate, publish and refresh a star schema."""
