"""Relationships between households: duplicate records and shared organisations."""
