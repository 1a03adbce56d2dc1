"""Models trained with Spark on run history, logs and table data."""
