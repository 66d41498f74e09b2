"""Sources and sinks: Parquet tables, page and sheet files, catalog versions and databases."""
