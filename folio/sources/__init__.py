"""Sources and sinks: Parquet tables, saved Atom responses, files and JSON exports."""
