"""Data sources and sinks: schema definitions, readers and the table store."""
