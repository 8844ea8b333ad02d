"""Landing discovery, archive and delimited readers, and Parquet table storage."""
