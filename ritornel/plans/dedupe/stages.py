"""Catalog deduplication. The five stages run in order, as each can create duplicates downstream.

1. Composers with the same name merge into the lowest id. Matching ignores case and accents.
2. Performers are deduplicated the same way.
3. Songs with the same title merge **regardless of composer** into the lowest id with a composer.
   Use ``title_merge_conflicts`` to preview where this would merge different works.
4. A linked recording merges into the linked recording of the same song with the largest superset
   of its performers. Dates are ignored, and a shared soloist never causes two ensembles to merge.
5. Duplicate source links are dropped.

Foreign keys to merged rows are remapped to the surviving row. All readings and dangling ids are
preserved, and the merge is idempotent.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from ritornel.catalog import Catalog
from ritornel.functions.text import fold
from ritornel.operators.containment import find_largest_supersets
from ritornel.operators.frames import union_all
from ritornel.operators.joins import broadcast_if_small, skew_join
from ritornel.operators.merging import (
    drop_merged_rows,
    build_survivor_mapping,
    remap_foreign_key,
)
from ritornel.schemas import FOREIGN_KEYS, RECORDING_SOURCE
from ritornel.session import map_concurrently
from ritornel.sources.scratch import materialize, materialize_with_count

STAGES = ("composer", "performer", "song", "recording", "recording_source")
NAME_COLUMNS = {
    "composer": "composer_name",
    "performer": "performer_name",
    "song": "title",
}


def duplicate_key(table: str) -> Column:
    """Return the key that groups a table's candidate duplicates. Null keys never match."""
    if table in NAME_COLUMNS:
        return fold(NAME_COLUMNS[table])
    return col("song_id") if table == "recording" else struct(*RECORDING_SOURCE.columns)


@dataclass(frozen=True)
class MergeResult:
    """The result of deduplicating a catalog.

    Attributes:
        catalog: the deduplicated catalog.
        inputs: each stage's input table, after the earlier stages have been applied.
        mappings: the ``(old_id, new_id)`` pairs of merged rows, for each table with an id column.
        num_merged: the row count of each mapping.
    """

    catalog: Catalog
    inputs: Mapping[str, DataFrame]
    mappings: Mapping[str, DataFrame]
    num_merged: Mapping[str, int]

    def report(self) -> DataFrame:
        """Return each stage's before and after row counts and its number of multi-row groups."""
        return union_all(map(self._stage_report, self.inputs))

    def _stage_report(self, table: str) -> DataFrame:
        input_df = self.inputs[table]
        if table in NAME_COLUMNS:
            # Each duplicate group has one survivor in the mapping, which avoids regrouping by name.
            groups = (
                self.mappings[table].selectExpr("new_id", "true AS is_group").distinct()
            )
            counts = union_all([input_df.selectExpr("1L AS count"), groups])
        else:
            counts = input_df.groupBy(duplicate_key(table)).count()
            counts = counts.withColumn("is_group", col("count") > 1)
        before = "coalesce(sum(count), 0)"
        after = (
            f"{before} - {self.num_merged[table]}"
            if table in self.mappings
            else "count(*)"
        )
        return counts.selectExpr(
            f"{STAGES.index(table) + 1} AS stage_no",
            f"'{table}' AS stage",
            f"{before} AS rows_before",
            f"{after} AS rows_after",
            "count_if(is_group) AS num_groups",
        )


def name_mapping(catalog: Catalog, table: str) -> DataFrame:
    """Build the id mapping that deduplicates composers, performers or songs by name or title."""
    is_preferred = col("composer_id").isNotNull() if table == "song" else None
    return build_survivor_mapping(
        catalog.table(table), f"{table}_id", duplicate_key(table), is_preferred
    )


def recording_performer_sets(catalog: Catalog) -> DataFrame:
    """Return the distinct existing performers of each linked recording, with its ``song_id``."""
    linked_ids = catalog.recording_source.select("recording_id").distinct()
    recordings = catalog.recording.join(linked_ids, "recording_id", "semi")
    credits = skew_join(
        catalog.recording_performer, catalog.performer, "performer_id", "semi"
    )
    return skew_join(credits.distinct(), recordings, "recording_id")


def recording_mapping(catalog: Catalog) -> DataFrame:
    """Map recordings to the same song's recording with the largest superset of their performers."""
    return find_largest_supersets(
        recording_performer_sets(catalog), "song_id", "recording_id", "performer_id"
    )


def apply_mapping(catalog: Catalog, table: str, mapping: DataFrame) -> Catalog:
    """Drop a table's merged rows and remap child foreign keys to the surviving ids."""
    id_column = f"{table}_id"
    updated_tables = {table: drop_merged_rows(catalog.table(table), id_column, mapping)}
    for child in (fk.child for fk in FOREIGN_KEYS if fk.parent == table):
        remapped = remap_foreign_key(catalog.table(child), id_column, mapping)
        updated_tables[child] = (
            remapped.distinct() if child == "recording_performer" else remapped
        )
    return catalog.replace(**updated_tables)


def dedupe_catalog(catalog: Catalog, stages: Collection[str] = STAGES) -> MergeResult:
    """Run the given stages in ``STAGES`` order. A stage with nothing to merge is a no-op."""
    if unknown_stages := set(stages) - set(STAGES):
        raise ValueError(f"Unknown merge stages: {sorted(unknown_stages)}")
    # Names and titles do not depend on earlier stages, so compute their mappings concurrently.
    name_tables = [table for table in NAME_COLUMNS if table in stages]
    results = map_concurrently(
        catalog.spark,
        lambda table: materialize_with_count(name_mapping(catalog, table)),
        name_tables,
    )
    mappings_with_counts = dict(zip(name_tables, results))

    inputs, mappings, num_merged = {}, {}, {}
    for table in (stage for stage in STAGES if stage in stages):
        inputs[table] = catalog.table(table)
        if table == "recording_source":
            catalog = catalog.replace(
                recording_source=catalog.recording_source.distinct()
            )
            continue
        if table == "recording":
            if num_merged.get("performer"):
                # The performer sets and the merged table both reuse the remapped credits.
                credits = materialize(catalog.recording_performer)
                catalog = catalog.replace(recording_performer=credits)
            mappings_with_counts[table] = materialize_with_count(
                recording_mapping(catalog)
            )
        mappings[table], num_merged[table] = mappings_with_counts[table]
        if num_merged[table]:
            catalog = apply_mapping(
                catalog, table, broadcast_if_small(*mappings_with_counts[table])
            )
    return MergeResult(catalog, inputs, mappings, num_merged)
