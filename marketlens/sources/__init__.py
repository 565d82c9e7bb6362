"""Sources and sinks: declared schemas, table reads, clean loads and stored tables."""
