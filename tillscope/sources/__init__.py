"""Sales data ingestion and table I/O."""
