"""Sources and sinks: raw CSV drops, Parquet layers and serving tables."""
