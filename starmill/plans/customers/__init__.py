"""Customer identity resolution and behaviour analytics."""
