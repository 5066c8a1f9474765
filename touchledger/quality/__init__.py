"""Data-quality checks and reconciliations between the feeds."""
