"""Revenue and margin reports for stores, products and channels."""
