"""Data quality checks for the source tables and for how the scoring rules interpret them."""
