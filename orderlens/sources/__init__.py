"""Reading and writing marketplace tables: Parquet folders, CSV extracts,
catalog tables, JDBC databases and bucketed layouts."""
