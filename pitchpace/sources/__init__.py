"""Landing file ingestion, table storage and exports."""
