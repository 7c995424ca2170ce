"""Scoring inputs, each available as a standalone extract."""
