"""Jobs that publish a repaired catalog or the diff between two catalogs."""

from functools import partial

from ritornel.catalog import Catalog
from ritornel.plans.revisions.differences import COMPARED_TABLES, table_changes
from ritornel.plans.revisions.repair import plan_repair, repair_report
from ritornel.schemas import ID_COLUMNS, POPULARITY_MEASURE
from ritornel.sources.catalog_store import (
    read_catalog,
    build_partition_rewrites,
    write_catalog,
)
from ritornel.sources.store import Append, Replace, Store, Version

REPAIR_REPORT = "repair_report"


def faulty_rows_table(table: str) -> str:
    """Return the name of the audit table for rows that repairs updated or quarantined."""
    return f"faulty_{table}_rows"


def changes_table(table: str) -> str:
    """Return the name under which a table's changes are published."""
    return f"{table}_changes"


def repair_references(store: Store) -> Version:
    """Repair dangling references and publish the catalog, the faulty rows and a report."""
    version = store.latest()
    # Keep the ids of quarantined rows reserved so that the rows can be restored.
    catalog = read_catalog(version).with_last_ids(*ID_COLUMNS)
    plan = plan_repair(catalog)
    writes = {faulty_rows_table(table): Append(df) for table, df in plan.faulty.items()}
    writes[REPAIR_REPORT] = Replace(repair_report(catalog, plan))
    if (readings_table := POPULARITY_MEASURE.name) in plan.faulty:
        writes |= build_partition_rewrites(
            version, plan.faulty[readings_table], partial(plan.mend, readings_table)
        )
    return write_catalog(version, "repair", plan.apply(catalog), writes)


def publish_changes(store: Store, old: Catalog, new: Catalog) -> Version:
    """Overwrite each table's diff in ``store``, including both the ``old`` and ``new`` rows."""
    writes = {
        changes_table(table.name): Replace(
            table_changes(table, old.table(table.name), new.table(table.name))
        )
        for table in COMPARED_TABLES
    }
    return store.latest().publish("catalog_changes", writes)
