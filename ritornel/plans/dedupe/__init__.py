"""Find and merge duplicate catalog records created during ingestion."""
