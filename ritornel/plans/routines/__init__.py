"""Pipelines that chain the load, merge, backfill, snapshot and report steps."""
