"""Sources and sinks: table definitions, Parquet directories, topics, databases and raw log files."""
