"""Ingestion of track metadata from the four services into one catalog."""
