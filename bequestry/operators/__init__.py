"""Skew-resistant DataFrame operators that stay distributed when one key holds much of the data."""
