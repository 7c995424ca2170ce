"""Scorecard evaluation: per-rule impact and ranking performance."""
