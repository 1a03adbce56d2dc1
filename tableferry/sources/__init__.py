"""Data sources and sinks: files, catalog tables, databases and other connectors."""
