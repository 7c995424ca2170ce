"""Compute, publish and explain household scores using the bequest scorecard."""
