"""Sources and sinks: Parquet tables, raw input files, CSV exports, databases and the catalog."""
