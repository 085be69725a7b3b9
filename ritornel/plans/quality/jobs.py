"""Publish the referential integrity audit."""

from ritornel.catalog import Catalog
from ritornel.plans.quality import integrity
from ritornel.sources.scratch import materialize
from ritornel.sources.store import Replace, Store, Version

INTEGRITY_AUDIT = "integrity_audit"
DANGLING_ROWS = "dangling_rows"


def audit_catalog(store: Store, catalog: Catalog) -> Version:
    """Overwrite the audit tables in ``store`` with counts per foreign key and dangling rows."""
    version = store.latest()
    findings = materialize(integrity.key_findings(catalog))
    writes = {
        INTEGRITY_AUDIT: Replace(integrity.audit_summary(findings)),
        DANGLING_ROWS: Replace(integrity.dangling_rows(catalog, findings)),
    }
    return version.publish("audit", writes)
