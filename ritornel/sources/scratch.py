"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates lineage, and gives Spark accurate size
statistics, so it is broadcast only if it is actually small. Each application has its own scratch
folder, which is created on first use and deleted on exit.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from tempfile import gettempdir
from threading import Lock
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from ritornel.sources.files import resolve_hadoop_path

_application_folders: dict[str, str] = {}
_application_lock = Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_table_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return Path(gettempdir()).as_uri()


def _get_application_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    with _application_lock:
        if app_id not in _application_folders:
            folder = f"{get_checkpoint_dir(spark).rstrip('/')}/ritornel-{uuid4().hex}"
            file_system, path = resolve_hadoop_path(spark, folder)
            file_system.mkdirs(path)
            file_system.deleteOnExit(path)
            _application_folders[app_id] = folder
        return _application_folders[app_id]


def new_scratch_path(spark: SparkSession, lasting: bool = False) -> str:
    """Return a unique path on shared storage. A ``lasting`` path outlives any scratch scope."""
    scope_folder = None if lasting else _scope_folder.get()
    return f"{scope_folder or _get_application_folder(spark)}/{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's intermediate tables to a temporary folder that is deleted on exit."""
    folder = new_scratch_path(spark)
    file_system, path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        file_system.delete(path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write the rows to scratch storage and return a DataFrame that reads them back."""
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _table_folders[materialized_df] = path
    return materialized_df


def release_materialized(*tables: DataFrame) -> None:
    """Delete the files backing ``materialize`` results that are no longer needed by any plan.

    Other DataFrames are ignored, so a loop does not need to know how its initial input was created.
    """
    for table in tables:
        if folder := _table_folders.pop(table, None):
            file_system, path = resolve_hadoop_path(table.sparkSession, folder)
            file_system.delete(path, True)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the rows and compute the given aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = (metric.alias(name) for name, metric in metrics.items())
    return materialize(rows.observe(observation, *metric_cols)), observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the rows and count them in the same pass."""
    materialized_df, metrics = materialize_with_metrics(rows, num_rows=count("*"))
    return materialized_df, metrics["num_rows"]
