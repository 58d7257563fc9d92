"""Writers for the Parquet warehouse, relational databases and ZIP archives."""
