"""Machine learning models used to challenge and validate the rule-based scorecard."""
