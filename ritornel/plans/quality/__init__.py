"""Data quality audits for the catalog, service links and snapshots."""
