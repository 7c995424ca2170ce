"""Batch publishing of reports."""
