"""Declarative scorecards: population filters and scoring rules that run as one Spark plan."""
