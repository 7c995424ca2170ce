"""Giving history, computed from individual gifts rather than from the database's rollups."""
