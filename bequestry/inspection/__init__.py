"""Jobs that expose intermediate scoring steps, for debugging unexpected scores."""
