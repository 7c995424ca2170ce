"""Build prospect lists and outreach plans for gift officers from household scores."""
