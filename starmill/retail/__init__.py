"""Sales data model for a coffee-shop chain, built on the generic operators."""
