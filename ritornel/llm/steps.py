"""Materialization, partitioning and join helpers for multi-step jobs. All data stays in the JVM."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from ritornel.operators.joins import skew_join
from ritornel.sources.scratch import materialize

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per-session stack of previous config values, with one entry for each running step.
_saved_conf_values: dict[SparkSession, list[str]] = {}
_conf_lock = Lock()


def settle(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and delete its shuffle files immediately so they don't accumulate."""
    with _enable_shuffle_cleanup(rows.sparkSession):
        return materialize(rows)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup for the session until the last concurrent step finishes."""
    with _conf_lock:
        _saved_conf_values.setdefault(spark, []).append(
            spark.conf.get(SHUFFLE_CLEANUP_CONF)
        )
        spark.conf.set(SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        with _conf_lock:
            spark.conf.set(SHUFFLE_CLEANUP_CONF, _saved_conf_values[spark].pop())
            if not _saved_conf_values[spark]:
                del _saved_conf_values[spark]


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_explode(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition before an explode. Spark would otherwise coalesce the still-small partitions."""
    return rows.repartition(shuffle_partitions(rows.sparkSession), *key)


def shuffle_join(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join without broadcasting, since Spark estimates exploded data from its pre-explode size."""
    return skew_join(rows, table.hint("merge"), key, how)


def shuffle_hash_join(
    rows: DataFrame, lookup: DataFrame, key: str | list[str], how: str = "semi"
) -> DataFrame:
    """Like ``shuffle_join``, but hash join a narrow table of distinct keys to avoid sorting."""
    return skew_join(rows, lookup.hint("shuffle_hash"), key, how)
