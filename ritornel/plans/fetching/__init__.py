"""Pending service requests for the external fetcher."""
