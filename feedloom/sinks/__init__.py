"""Table sinks: Parquet folders, the Spark catalog, SQL databases and CSV files for spreadsheets."""
