"""Low-cost approximate queries, and a small sample of the star schema for development."""
