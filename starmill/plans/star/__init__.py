"""Jobs that build individual star schema tables or the full schema."""
