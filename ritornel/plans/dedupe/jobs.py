"""Deduplicate a store's catalog."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame

from ritornel.operators.joins import skew_join
from ritornel.operators.merging import remap_foreign_key
from ritornel.plans.dedupe.stages import STAGES, MergeResult, dedupe_catalog
from ritornel.sources.catalog_store import (
    read_catalog,
    build_partition_rewrites,
    write_catalog,
)
from ritornel.sources.store import Append, Replace, Store, Version, Write

MERGE_REPORT = "merge_report"


def merged_ids_table(table: str) -> str:
    """Return the name of a table's merge log, which downstream systems can use to remap ids."""
    return f"merged_{table}_ids"


def build_merge_audit_writes(result: MergeResult) -> dict[str, Write]:
    """Build the writes for the stage report and merge logs published with a merged catalog."""
    logs = {
        merged_ids_table(table): Append(mapping)
        for table, mapping in result.mappings.items()
    }
    return {MERGE_REPORT: Replace(result.report()), **logs}


def build_affected_partition_writes(
    version: Version, recording_mapping: DataFrame
) -> dict[str, Write]:
    """Build rewrites for only the date partitions that contain readings of merged recordings.

    Duplicates come from recent loads, so a routine merge leaves nearly all history untouched.
    """
    old_ids = recording_mapping.selectExpr("old_id AS recording_id")
    affected = skew_join(
        read_catalog(version).popularity_measure, old_ids, "recording_id", "semi"
    )
    remap_ids = partial(
        remap_foreign_key, column="recording_id", mapping=recording_mapping
    )
    return build_partition_rewrites(version, affected, remap_ids)


def dedupe(store: Store, stages: Collection[str] = STAGES) -> Version:
    """Publish the deduplicated catalog as a new version. The old one stays intact and readable."""
    version = store.latest()
    result = dedupe_catalog(read_catalog(version), stages)
    writes = build_merge_audit_writes(result)
    if result.num_merged.get("recording"):
        writes |= build_affected_partition_writes(version, result.mappings["recording"])
    return write_catalog(version, "dedupe", result.catalog, writes)
