"""Inspect a table's file layout and select the folders to compact."""

from collections import defaultdict
from collections.abc import Collection, Iterable
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame, GroupedData, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    regexp_replace,
)
from pyspark.sql.types import StructType

from ritornel.functions.numbers import exact_sum, mean
from ritornel.operators.frames import constant_rows
from ritornel.schemas import POPULARITY_MEASURE
from ritornel.sources.store import (
    NULL_PARTITION,
    Version,
    partition_value,
    get_writer_job_name,
)

COMPACTION = "compact"
UNDATED = "undated"

# In unpartitioned tables, skip folders whose average file size reaches this fraction of the target.
_MIN_FILL_RATIO = 0.25


class Rewrite(NamedTuple):
    """A group of folders, identified by partition value, to compact into ``num_files`` files.

    The output is a single folder. In an unpartitioned table, each folder has its own value.
    """

    values: set[str | None]
    num_bytes: int
    files_before: int
    num_files: int


def folder_sizes(
    version: Version, name: str, partitions: Collection | None = None
) -> DataFrame:
    """Return the ``partition``, ``num_files`` and ``num_bytes`` of each ``folder`` in a table.

    Listing runs on the executors when there are many folders. No file is opened.
    """
    spark = version.store.spark
    folders = version.folders(name, partitions)
    if folders:
        files = spark.read.format("binaryFile").load(folders, recursiveFileLookup=True)
    else:
        files = constant_rows(
            spark, [], StructType.fromDDL("path STRING, length BIGINT")
        )
    return (
        files.groupBy(regexp_replace("path", "/[^/]*$", "").alias("folder"))
        .agg(count("*").alias("num_files"), F.sum("length").alias("num_bytes"))
        .selectExpr(
            "*",
            f"nullif(substring_index(folder, '=', -1), '{NULL_PARTITION}') partition",
        )
    )


def plan_rewrites(
    version: Version, name: str, file_bytes: int, min_appends: int
) -> list[Rewrite]:
    """Plan the rewrites that compact each partition into one folder with as few files as needed.

    To keep compaction incremental, only partitions with at least ``min_appends`` appends since
    their last compaction are considered. For the same reason, an unpartitioned table compacts only
    the folders with undersized files.
    """
    is_partitioned = bool(version.tables[name]["partition_by"])
    partition_paths = defaultdict(list)
    for folder in version.folders(name):
        partition_paths[is_partitioned and partition_value(folder)].append(folder)
    eligible = [
        paths
        for paths in partition_paths.values()
        if _num_appends(paths) >= min_appends
    ]
    if not eligible:
        return []

    candidates = defaultdict(list)
    partitions = {partition_value(folder) for paths in eligible for folder in paths}
    for folder in folder_sizes(version, name, partitions).collect():
        if (
            is_partitioned
            or folder.num_bytes < _MIN_FILL_RATIO * file_bytes * folder.num_files
        ):
            candidates[is_partitioned and folder.partition].append(folder)
    rewrites = (
        _plan_rewrite(folders, file_bytes, min_appends)
        for folders in candidates.values()
    )
    return [rewrite for rewrite in rewrites if rewrite]


def _num_appends(folders: Iterable[str]) -> int:
    return sum(get_writer_job_name(folder) != COMPACTION for folder in folders)


def _plan_rewrite(
    folder_stats: list[Row], file_bytes: int, min_appends: int
) -> Rewrite | None:
    num_bytes = sum(row.num_bytes for row in folder_stats)
    num_files = sum(row.num_files for row in folder_stats)
    target_files = max(ceil(num_bytes / file_bytes), 1)
    is_fragmented = len(folder_stats) > 1 or num_files > target_files
    if (
        is_fragmented
        and _num_appends(row.folder for row in folder_stats) >= min_appends
    ):
        return Rewrite(
            {row.partition for row in folder_stats}, num_bytes, num_files, target_files
        )
    return None


def daily_compaction_report(before: Version, after: Version) -> DataFrame:
    """Report file counts in both versions and control totals for ``after``, per day of readings.

    ``num_appends`` is the day's folder count in ``before``. ``avg_value`` averages across all
    measures, so it is only useful for reconciling the same day between versions.
    """
    name = POPULARITY_MEASURE.name

    def group_by_day(df: DataFrame, day: str) -> GroupedData:
        return df.groupBy(
            coalesce(col(day).cast("string"), lit(UNDATED)).alias("pop_day")
        )

    layout_before = group_by_day(folder_sizes(before, name), "partition").agg(
        count("*").alias("num_appends"), F.sum("num_files").alias("files_before")
    )
    layout_after = group_by_day(folder_sizes(after, name), "partition").agg(
        F.sum("num_files").alias("files_after")
    )
    control_totals = group_by_day(after.read(name), "pop_date").agg(
        count("*").alias("num_readings"),
        count_distinct("recording_id").alias("num_recordings"),
        F.min("popularity_measure_id").alias("min_id"),
        F.max("popularity_measure_id").alias("max_id"),
        count("value").alias("num_values"),
        mean(exact_sum("value"), count("value")).alias("avg_value"),
    )
    return layout_before.join(layout_after, "pop_day").join(control_totals, "pop_day")
