"""Sources and sinks: source systems, landing CSV, raw Parquet, the warehouse."""
