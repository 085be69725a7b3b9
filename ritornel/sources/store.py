"""Versioned Parquet store with atomic multi-table commits.

Parquet files are immutable::

    <root>/<table>/segment=v<number>-<job>-<id>/[<partition>=<value>/]part-*.parquet
    <root>/_versions/<number>.json

Each version is a small manifest listing the folders of each table. It is written last, so readers
see all of a job's tables or none, and an interrupted job leaves only unreferenced folders.
Appending or correcting a day of readings writes only that day's partition.
"""

from __future__ import annotations

import json
import logging
from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ritornel.operators.frames import constant_rows
from ritornel.session import map_concurrently
from ritornel.sources import files
from ritornel.sources.scratch import new_scratch_path

_log = logging.getLogger(__name__)

# Spark's placeholder for a null partition value in folder names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class ConcurrentUpdateError(RuntimeError):
    """Raised when another job commits first. No changes were published; retry the job."""


@dataclass(frozen=True)
class Write(ABC):
    """A write to one table, optionally partitioned by a date or integer column.

    Partitioned writes are first rebalanced on that column. Disable ``rebalance`` if the rows are
    already repartitioned. ``options`` are passed to the Parquet writer.
    """

    rows: DataFrame
    partition_by: str | None = None
    rebalance: bool = field(default=True, kw_only=True)
    options: Mapping[str, str] = field(default_factory=dict, kw_only=True)

    @abstractmethod
    def kept(self, folders: list[str]) -> list[str]:
        """Return the existing folders that remain part of the table after this write."""


class Append(Write):
    """Append the rows to the table."""

    def kept(self, folders: list[str]) -> list[str]:
        return folders


class Replace(Write):
    """Overwrite the entire table."""

    def kept(self, folders: list[str]) -> list[str]:
        return []


@dataclass(frozen=True)
class ReplacePartitions(Write):
    """Overwrite the partitions listed in ``values``."""

    values: Collection = ()

    def kept(self, folders: list[str]) -> list[str]:
        return sorted(
            set(folders) - set(_filter_partition_folders(folders, self.values))
        )


def partition_value(folder: str) -> str | None:
    """Return a folder's partition value as a string, or its unique segment ID if unpartitioned."""
    value = folder.rpartition("=")[2]
    return None if value == NULL_PARTITION else value


def get_writer_job_name(folder: str) -> str:
    """Return the name of the job that wrote a folder."""
    return folder.rpartition("segment=")[2].split("-")[1]


def _filter_partition_folders(folders: list[str], values: Collection) -> list[str]:
    target_values = {None if value is None else str(value) for value in values}
    return [folder for folder in folders if partition_value(folder) in target_values]


@dataclass(frozen=True)
class Store:
    """A folder of versioned tables that supports a single writer and concurrent readers."""

    spark: SparkSession
    root: str
    further_notes: Mapping[str, Any] = field(default_factory=dict, compare=False)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Store:
        """Create an empty scratch store that lasts at most as long as the Spark application."""
        return cls(spark, new_scratch_path(spark))

    @classmethod
    def existing(cls, spark: SparkSession, root: str) -> Store:
        """Open a store, failing if it has no versions so a mistyped path cannot create one."""
        store = cls(spark, root)
        if not store.latest().number:
            raise FileNotFoundError(f"{root} is not a store")
        return store

    def noting(self, **notes: Any) -> Store:
        """Return a handle to the same store that adds ``notes`` to every commit's metadata."""
        return replace(self, further_notes=notes)

    def version_numbers(self) -> list[int]:
        """List the published version numbers in ascending order."""
        names = files.list_names(self.spark, f"{self.root}/_versions")
        return [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]

    def version_file(self, number: int) -> str:
        """Return the manifest path for a version number."""
        return f"{self.root}/_versions/{number:010d}.json"

    def version(self, number: int) -> Version:
        """Load a published version. Its contents never change while it is retained."""
        manifest = json.loads(files.read_text(self.spark, self.version_file(number)))
        return Version(self, number, **manifest)

    def latest(self) -> Version:
        """Return the latest version, or an empty version 0 if nothing has been published."""
        name = files.find_max_name(self.spark, f"{self.root}/_versions/*.json")
        return (
            self.version(int(name.removesuffix(".json"))) if name else Version(self, 0)
        )

    def work_area(self, number: int) -> Store:
        """Return a private staging store for a multi-step job based on the given version."""
        return Store(self.spark, f"{self.root}/_work/{number}")

    def unused_folders(self, keep: int = 1) -> list[str]:
        """List the folders not referenced by any of the latest ``keep`` versions.

        Nothing is deleted. The result includes the uncommitted folders of any running job.
        """
        if keep < 1:
            raise ValueError("The latest version must be kept.")
        retained = [
            self.version(number).tables for number in self.version_numbers()[-keep:]
        ]
        work_areas = set(files.list_names(self.spark, f"{self.root}/_work"))
        unused = [
            self.work_area(int(area)).root
            for area in work_areas - {str(self.latest().number)}
        ]
        for name in files.list_names(self.spark, self.root):
            used = {
                folder
                for tables in retained
                if name in tables
                for folder in tables[name]["folders"]
            }
            partitioned_segments = {folder.partition("/")[0] for folder in used} - used
            base_path = f"{self.root}/{name}"
            for segment in files.list_names(self.spark, base_path, prefix="segment="):
                folders = [segment]
                if segment in partitioned_segments:
                    entries = files.list_names(self.spark, f"{base_path}/{segment}")
                    folders = [
                        f"{segment}/{entry}" for entry in entries if "=" in entry
                    ]
                unused += [
                    f"{base_path}/{folder}" for folder in folders if folder not in used
                ]
        return sorted(unused)


@dataclass(frozen=True)
class Version:
    """A consistent snapshot of a store.

    Attributes:
        job: name of the job that created this version.
        segment: name of the segment folders written by that job.
        notes: small metadata values committed with the tables, such as job progress.
    """

    store: Store
    number: int
    job: str = ""
    segment: str = ""
    tables: Mapping[str, dict[str, Any]] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)

    def read(
        self,
        name: str,
        partitions: Collection | None = None,
        schema: StructType | None = None,
    ) -> DataFrame:
        """Read a table or selected partitions. ``schema`` defaults to the last written schema."""
        folders = self.tables[name]["folders"]
        selected = (
            folders
            if partitions is None
            else _filter_partition_folders(folders, partitions)
        )
        return self._scan(name, selected, schema)

    def partitions(self, name: str) -> list[str]:
        """List a table's non-null partition values as strings (empty if the table is missing)."""
        folders = self.tables[name]["folders"] if name in self.tables else []
        return sorted(set(map(partition_value, folders)) - {None})

    def folders(self, name: str, partitions: Collection | None = None) -> list[str]:
        """Return the Parquet folder paths for a table or selected partitions."""
        folders = self.tables[name]["folders"]
        selected = (
            folders
            if partitions is None
            else _filter_partition_folders(folders, partitions)
        )
        return [f"{self.store.root}/{name}/{folder}" for folder in selected]

    def written(self, name: str) -> DataFrame:
        """Read only the rows that this version wrote to a table."""
        folders = self.tables[name]["folders"]
        return self._scan(
            name, [folder for folder in folders if folder.startswith(self.segment)]
        )

    def union_stored(
        self, name: str, df: DataFrame, partitions: Collection | None = None
    ) -> DataFrame:
        """Union ``df`` with a table's stored rows, if the table exists."""
        if name not in self.tables:
            return df
        return df.unionByName(self.read(name, partitions).select(*df.columns))

    def publish(self, job: str, writes: Mapping[str, Write], **notes: Any) -> Version:
        """Write the tables and commit them atomically as the next version."""
        return self.stage(job, writes).commit(**notes)

    def stage(self, job: str, writes: Mapping[str, Write]) -> Version:
        """Write the next version's tables so they can be validated before ``commit``."""
        segment = f"segment=v{self.number + 1}-{job}-{uuid4().hex}"

        def write_table(name: str) -> dict[str, Any]:
            return self._write(name, writes[name], segment)

        updated_tables = dict(
            zip(writes, map_concurrently(self.store.spark, write_table, writes))
        )
        tables = {**self.tables, **updated_tables}
        return Version(self.store, self.number + 1, job, segment, tables, self.notes)

    def commit(self, **notes: Any) -> Version:
        """Make a staged version visible to readers, adding ``notes`` to its metadata."""
        manifest = {
            "job": self.job,
            "segment": self.segment,
            "tables": self.tables,
            "notes": {**self.notes, **self.store.further_notes, **notes},
        }
        manifest_path = self.store.version_file(self.number)
        try:
            files.create_text_atomically(
                self.store.spark, manifest_path, json.dumps(manifest)
            )
        except FileExistsError as error:
            raise ConcurrentUpdateError(
                f"{manifest_path} was published by another job"
            ) from error
        _log.info(
            "%s published version %d of %s", self.job, self.number, self.store.root
        )
        return Version(self.store, self.number, **manifest)

    def _scan(
        self, name: str, folders: list[str], schema: StructType | None = None
    ) -> DataFrame:
        spark = self.store.spark
        base_path = f"{self.store.root}/{name}"
        schema = schema or StructType.fromJson(self.tables[name]["schema"])
        if not folders:
            return constant_rows(spark, [], schema)
        reader = spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{folder}" for folder in folders)).select(
            *schema.names
        )

    def _write(self, name: str, write: Write, segment: str) -> dict[str, Any]:
        path = f"{self.store.root}/{name}/{segment}"
        partition_col = write.partition_by
        if partition_col:
            # Rebalance to coalesce each small partition into one file and split large ones.
            df = (
                write.rows.hint("rebalance", partition_col)
                if write.rebalance
                else write.rows
            )
            df.write.options(**write.options).partitionBy(partition_col).parquet(path)
            entries = files.list_names(
                self.store.spark, path, prefix=f"{partition_col}="
            )
            new_folders = [f"{segment}/{entry}" for entry in entries]
        else:
            write.rows.write.options(**write.options).parquet(path)
            new_folders = [segment]
        retained_folders = (
            write.kept(self.tables[name]["folders"]) if name in self.tables else []
        )
        return {
            "schema": write.rows.schema.toNullable().jsonValue(),
            "partition_by": partition_col,
            "folders": [*retained_folders, *new_folders],
        }
