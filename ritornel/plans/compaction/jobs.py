"""Compact a store without changing its data. Earlier versions remain readable."""

from collections.abc import Collection
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from ritornel.functions.numbers import exact_sum
from ritornel.operators.frames import constant_rows
from ritornel.plans.compaction.layout import COMPACTION, Rewrite, plan_rewrites
from ritornel.schemas import POPULARITY_MEASURE, SERIES_KEY
from ritornel.session import map_concurrently
from ritornel.sources.store import ReplacePartitions, Store, Version

TARGET_FILE_BYTES = 256 << 20

# Jobs that append frequently auto-compact a partition once it has this many new folders.
CROWDED_APPENDS = 32

# This sort order improves compression and lets filters on recordings skip most row groups.
_FILE_SORT_COLUMNS = {POPULARITY_MEASURE.name: [*SERIES_KEY, "date"]}

_FILE_ALLOCATION_SCHEMA = "_value STRING, _first_file INT, _num_files INT"


def plan_compaction(
    version: Version,
    tables: Collection[str] | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
    min_appends: int = 1,
) -> dict[str, list[Rewrite]]:
    """Return the rewrites ``compact_store`` would run for each table that needs compaction."""
    names = sorted(version.tables if tables is None else tables)
    if unknown := set(names) - set(version.tables):
        raise ValueError(f"{version.store.root} has no tables {sorted(unknown)}")
    if file_bytes < 1 or min_appends < 1:
        raise ValueError("The file size and the number of appends must be positive.")
    plan_table = partial(
        plan_rewrites, version, file_bytes=file_bytes, min_appends=min_appends
    )
    plans = zip(names, map_concurrently(version.store.spark, plan_table, names))
    return {name: rewrites for name, rewrites in plans if rewrites}


def compact_store(
    store: Store,
    tables: Collection[str] | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
    min_appends: int = 1,
    compare_contents: bool = False,
) -> Version:
    """Compact each partition of the given tables (default: all) into a single folder.

    Partitions that are already compact or have fewer than ``min_appends`` new folders are skipped.
    The rest are rewritten into files of about ``file_bytes``, verified by row count and published
    as one version. The previous version's notes carry over, so jobs and streams resume where they
    left off. No version is published if nothing needs rewriting. Files in an attached folder are
    never modified.

    With ``compare_contents``, the checksums of the old and new rows must also match. This requires
    a full scan of both and is recommended if the old files will be deleted afterwards.
    """
    version = store.latest()
    plans = plan_compaction(version, tables, file_bytes, min_appends)
    writes = {
        name: _build_compaction_write(version, name, rewrites)
        for name, rewrites in plans.items()
    }
    if not writes:
        return version
    staged = version.stage(COMPACTION, writes)

    def verify_rewrite(name: str) -> None:
        old = version.read(name, writes[name].values)
        new = staged.written(name)
        if old.count() != new.count() or (
            compare_contents and _checksum(old) != _checksum(new)
        ):
            raise RuntimeError(
                f"The rewritten {name} has other rows; nothing was published."
            )

    map_concurrently(store.spark, verify_rewrite, writes)
    return staged.commit()


def compact_fragmented_partitions(before: Version, after: Version) -> Version:
    """Compact fragmented partitions in the tables a job just wrote. Usually a no-op."""
    changed = [
        name for name, table in after.tables.items() if table != before.tables.get(name)
    ]
    return compact_store(after.store, changed, min_appends=CROWDED_APPENDS)


def _checksum(df: DataFrame) -> Row:
    """Return an order-independent checksum by summing row hashes.

    Rows are cast to strings because Spark cannot hash map columns.
    """
    hashes = df.select(xxhash64(struct("*").cast("string")).alias("hash"))
    return hashes.agg(exact_sum("hash")).first()


def _build_compaction_write(
    version: Version, name: str, rewrites: list[Rewrite]
) -> ReplacePartitions:
    """Build a write with one task per output file.

    Each partition's rows are distributed evenly across its files, regardless of key skew.
    """
    partition_col = version.tables[name]["partition_by"]
    partitions = {value for rewrite in rewrites for value in rewrite.values}
    file_counts = [rewrite.num_files for rewrite in rewrites]
    *file_offsets, num_files = accumulate(file_counts, initial=0)
    # The input files are fixed, so the generated row ids are deterministic across task retries.
    df = version.read(name, partitions).withColumn(
        "_draw", F.hash(monotonically_increasing_id())
    )
    if partition_col:
        ranges = zip(
            (min(rewrite.values) for rewrite in rewrites), file_offsets, file_counts
        )
        allocation = constant_rows(
            df.sparkSession, ranges, StructType.fromDDL(_FILE_ALLOCATION_SCHEMA)
        )
        join_condition = df[partition_col].eqNullSafe(
            allocation["_value"].cast(df.schema[partition_col].dataType)
        )
        repartitioned = (
            df.join(broadcast(allocation), join_condition)
            .repartitionById(
                num_files, expr("int(_first_file + pmod(_draw, _num_files))")
            )
            .drop("_draw", *allocation.columns)
            .sortWithinPartitions(partition_col, *_FILE_SORT_COLUMNS.get(name, ()))
        )
    else:
        file_index = pmod("_draw", lit(num_files)).cast("int")
        repartitioned = df.repartitionById(num_files, file_index).drop("_draw")
    return ReplacePartitions(repartitioned, partition_col, partitions, rebalance=False)
