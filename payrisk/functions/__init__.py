"""Column expressions: row-level payment features and CSV cell parsing."""
