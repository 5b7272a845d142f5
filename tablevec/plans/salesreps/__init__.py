"""Sales rep metrics and comparisons."""
