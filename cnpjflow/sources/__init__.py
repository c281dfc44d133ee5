"""Sources and sinks: stored registry tables, landed file lines, CSV files, Parquet and CSV writers."""
