"""Backfill missing composers from track searches."""
