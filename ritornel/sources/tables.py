"""Read unversioned ``<name>.parquet`` files or folders with their declared schemas."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField

from ritornel.functions.dates import day_of
from ritornel.operators.frames import constant_rows
from ritornel.schemas import Table


def file_name(table: Table) -> str:
    """Return the table's file name in an unversioned data folder."""
    return f"{table.name}.parquet"


def _with_date_partition(df: DataFrame, table: Table) -> DataFrame:
    return df.withColumn("pop_date", day_of(table.day_of)) if table.day_of else df


def scan_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table with its declared schema."""
    return _with_date_partition(
        spark.read.schema(table.schema).parquet(f"{folder}/{file_name(table)}"), table
    )


def literal_path(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", path)


def scan_files(spark: SparkSession, paths: Sequence[str], table: Table) -> DataFrame:
    """Read the given files with the table's declared schema. ``paths`` may be empty."""
    if not paths:
        return empty_table(spark, table)
    return _with_date_partition(
        spark.read.schema(table.schema).parquet(*map(literal_path, paths)), table
    )


def create_file_stream_reader(
    spark: SparkSession, max_files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that picks up new files regardless of their modification time."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader


def stream_table(
    spark: SparkSession,
    folder: str,
    table: Table,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a file stream with its declared schema."""
    reader = create_file_stream_reader(spark, max_files_per_batch).schema(table.schema)
    # File streams treat a plain path as a directory, so use a glob to also match a single file.
    return _with_date_partition(
        reader.parquet(f"{folder}/{{{file_name(table)}}}"), table
    )


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the table's schema."""
    return _with_date_partition(constant_rows(spark, [], table.schema), table)


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast the table's declared columns, filling missing nullable ones with null."""
    input_cols = set(df.columns)

    def build_cast_expr(field: StructField) -> str:
        source = (
            "NULL"
            if field.nullable and field.name not in input_cols
            else f"`{field.name}`"
        )
        return f"CAST({source} AS {field.dataType.simpleString()}) AS `{field.name}`"

    return _with_date_partition(
        df.selectExpr(*map(build_cast_expr, table.schema)), table
    )
