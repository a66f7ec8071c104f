"""Reading and writing ERP tables: Parquet folders, CSV, JDBC and job sinks."""
