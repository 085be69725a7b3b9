"""The maintenance cycle: merge duplicates, backfill missing composers, then merge again.

The first two steps are checkpointed in the work area of the starting version. An interrupted cycle
resumes from the last checkpoint unless another job has published since. Readers see only the final
catalog, and the readings are rewritten once for both merges.
"""

from pyspark.sql import DataFrame

from ritornel.catalog import Catalog
from ritornel.operators.merging import chain_mappings, remap_foreign_key
from ritornel.plans.backfill.jobs import (
    BACKFILL_METRICS,
    BACKFILL_TABLES,
    fill_composers,
)
from ritornel.plans.dedupe.jobs import (
    MERGE_REPORT,
    build_merge_audit_writes,
    merged_ids_table,
    build_affected_partition_writes,
)
from ritornel.plans.dedupe.stages import NAME_COLUMNS, MergeResult, dedupe_catalog
from ritornel.schemas import CATALOG_TABLES, POPULARITY_MEASURE
from ritornel.sources.catalog_store import (
    build_catalog_writes,
    read_catalog,
    write_catalog,
)
from ritornel.sources.store import Append, Replace, Store, Version, Write

# The backfill adds composers and links, and a recording's first link may make it eligible to merge.
_POST_BACKFILL_STAGES = ("composer", "recording", "recording_source")


def maintain_catalog(store: Store, searches: DataFrame) -> Version:
    """Run or resume the maintenance cycle and publish the result as a single version."""
    version = store.latest()
    stored = read_catalog(version)
    checkpoint = store.work_area(version.number).latest()

    if MERGE_REPORT not in checkpoint.tables:
        merge_result = dedupe_catalog(stored.with_last_ids("composer_id"))
        checkpoint = _save_step(
            checkpoint,
            "merge",
            merge_result.catalog,
            build_merge_audit_writes(merge_result),
        )
    if BACKFILL_METRICS not in checkpoint.tables:
        checkpoint = _save_step(
            checkpoint,
            "backfill",
            *fill_composers(_restore_catalog(stored, checkpoint), searches)
        )

    backfilled = _restore_catalog(stored, checkpoint)
    changed_tables = {
        name: backfilled.table(name)
        for name in CATALOG_TABLES
        if name in checkpoint.tables
    }
    merge_result = dedupe_catalog(
        backfilled.replace(**changed_tables), _POST_BACKFILL_STAGES
    )
    mappings = _chained_mappings(checkpoint, merge_result)
    final_catalog = merge_result.catalog
    writes = _build_cycle_audit_writes(checkpoint, merge_result)
    writes |= {
        merged_ids_table(table): Append(mapping) for table, mapping in mappings.items()
    }
    if not mappings["recording"].isEmpty():
        remapped_readings = remap_foreign_key(
            stored.popularity_measure, "recording_id", mappings["recording"]
        )
        final_catalog = final_catalog.replace(popularity_measure=remapped_readings)
        writes |= build_affected_partition_writes(version, mappings["recording"])
    return write_catalog(version, "maintain", final_catalog, writes)


def _save_step(
    checkpoint: Version, name: str, catalog: Catalog, audit_writes: dict[str, Write]
) -> Version:
    changed_tables = set(build_catalog_writes(catalog)) - {POPULARITY_MEASURE.name}
    catalog_writes = {
        table: Replace(catalog.table(table)) for table in sorted(changed_tables)
    }
    return checkpoint.publish(
        name, {**catalog_writes, **audit_writes}, last_ids=catalog.last_ids
    )


def _restore_catalog(stored: Catalog, checkpoint: Version) -> Catalog:
    """Overlay the checkpointed tables on the stored catalog. Readings are not yet remapped."""
    checkpointed = read_catalog(checkpoint)
    return Catalog(
        stored.spark,
        lambda table: (
            checkpointed if table.name in checkpoint.tables else stored
        ).table(table.name),
        last_ids=checkpointed.last_ids,
    )


def _chained_mappings(
    checkpoint: Version, second_merge: MergeResult
) -> dict[str, DataFrame]:
    tables = (*NAME_COLUMNS, "recording")
    mappings = {table: checkpoint.read(merged_ids_table(table)) for table in tables}
    for table, mapping in second_merge.mappings.items():
        mappings[table] = chain_mappings(mappings[table], mapping)
    return mappings


def _build_cycle_audit_writes(
    checkpoint: Version, second_merge: MergeResult
) -> dict[str, Write]:
    first_report = checkpoint.read(MERGE_REPORT).selectExpr("1 AS merge_no", "*")
    second_report = second_merge.report().selectExpr("2 AS merge_no", "*")
    return {
        MERGE_REPORT: Replace(first_report.unionByName(second_report)),
        **{name: Replace(checkpoint.read(name)) for name in BACKFILL_TABLES},
    }
