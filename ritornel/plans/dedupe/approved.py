"""Merge manually approved duplicate pairs, such as those matched by typos or shared track ids.

The input is any table whose first two columns hold ids, so a review list can be passed as is once
false positives are removed. Pair order, direction and repetition do not affect the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, when

from ritornel.catalog import Catalog
from ritornel.operators.components import connected_components
from ritornel.operators.frames import quarantine_failures, union_all
from ritornel.operators.joins import skew_join
from ritornel.plans.dedupe.jobs import merged_ids_table, build_affected_partition_writes
from ritornel.plans.dedupe.stages import apply_mapping
from ritornel.session import map_concurrently
from ritornel.sources.catalog_store import read_catalog, write_catalog
from ritornel.sources.scratch import materialize, materialize_with_count
from ritornel.sources.store import Append, Replace, Store, Version, Write

REJECTED_PAIRS = "rejected_pairs"

UNKNOWN_ID = "unknown_id"
MERGED_ID = "merged_id"


def validate_pairs(
    catalog: Catalog, table: str, pairs: DataFrame, merged_ids: DataFrame | None = None
) -> DataFrame:
    """Return each distinct pair with its parsed ids ``a`` and ``b``, and a ``reason`` if invalid.

    The reason is ``unknown_id`` if either value is null, malformed or not in the table. If every
    missing id appears in the ``merged_ids`` log, the reason is ``merged_id`` instead.
    """
    raw_pairs = pairs.select(pairs[0].cast("string"), pairs[1].cast("string")).toDF(
        "one", "other"
    )
    id_exprs = ("try_cast(one AS bigint) AS a", "try_cast(other AS bigint) AS b")
    known_ids = catalog.table(table).selectExpr(
        f"{table}_id AS id", "true AS is_present"
    )
    if merged_ids is not None:
        known_ids = known_ids.union(merged_ids.selectExpr("old_id", "false"))
        known_ids = known_ids.groupBy("id").agg(F.max("is_present"))
    validated = raw_pairs.distinct().selectExpr("*", *id_exprs)
    for side in ("a", "b"):
        validated = skew_join(
            validated, known_ids.toDF(side, f"has_{side}"), side, "left"
        )
    is_unknown = expr("has_a IS NULL OR has_b IS NULL")
    is_merged = ~expr("has_a AND has_b")
    reason = when(is_unknown, UNKNOWN_ID).when(is_merged, MERGED_ID)
    return validated.withColumn("reason", reason).drop("has_a", "has_b")


def merge_approved(
    store: Store,
    performer_pairs: DataFrame | None = None,
    recording_pairs: DataFrame | None = None,
) -> Version:
    """Merge each connected component of approved pairs into one row and publish the catalog.

    The row with the lowest id survives unchanged. Credits, links and readings are remapped to it;
    credits and links are then deduplicated, while all readings are kept. Each merged id is logged
    with its survivor, and invalid pairs overwrite ``rejected_pairs``. The previous version stays
    intact, and reapplying the same pairs leaves the catalog unchanged.
    """
    pairs_by_table = {"performer": performer_pairs, "recording": recording_pairs}
    pairs_by_table = {
        table: pairs for table, pairs in pairs_by_table.items() if pairs is not None
    }
    if not pairs_by_table:
        raise ValueError("Give pairs of performers, of recordings or of both.")
    version = store.latest()
    original = catalog = read_catalog(version)

    def resolve_pairs(table: str) -> tuple[DataFrame, int, DataFrame]:
        log_table = merged_ids_table(table)
        merged_ids = version.read(log_table) if log_table in version.tables else None
        validated = materialize(
            validate_pairs(original, table, pairs_by_table[table], merged_ids)
        )
        valid, rejected = quarantine_failures(validated)
        mapping = connected_components(valid).filter("old_id != new_id")
        quarantined = rejected.select(
            lit(table).alias("table_name"), "one", "other", "reason"
        )
        return *materialize_with_count(mapping), quarantined

    results = dict(
        zip(
            pairs_by_table, map_concurrently(store.spark, resolve_pairs, pairs_by_table)
        )
    )
    all_rejected = union_all(rejected for *_, rejected in results.values())
    writes: dict[str, Write] = {REJECTED_PAIRS: Replace(all_rejected)}
    for table, (mapping, num_merged, _) in results.items():
        writes[merged_ids_table(table)] = Append(mapping)
        if num_merged:
            catalog = apply_mapping(catalog, table, mapping)
        if num_merged and table == "recording":
            writes |= build_affected_partition_writes(version, mapping)
    catalog = catalog.replace(
        recording_performer=catalog.recording_performer.distinct(),
        recording_source=catalog.recording_source.distinct(),
    )
    return write_catalog(version, "merge_approved", catalog, writes)
