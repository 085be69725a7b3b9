"""Helpers for running NumPy code in Spark tasks on size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from io import BytesIO
from pathlib import Path
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ritornel.sources.files import write_bytes
from ritornel.sources.scratch import new_scratch_path

Batches = Iterable[pa.RecordBatch]

_SLICE_BYTES = 2 << 20

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, even if it is not installed there."""
    if spark.sparkContext in _shipped_contexts:
        return
    package = Path(__file__).parents[1]
    # If the library is running from an archive, it was already distributed with --py-files.
    if package.is_dir():
        buffer = BytesIO()
        with ZipFile(buffer, "w") as archive:
            for module in package.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package.parent).as_posix(), module.read_bytes()
                )
        zip_path = f"{new_scratch_path(spark, lasting=True)}.zip"
        write_bytes(spark, zip_path, buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
    _shipped_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def apply_per_slice(
    spark: SparkSession,
    func: Callable[..., Iterable[pa.Array]],
    schema_ddl: str,
    *input_cols: Column | str,
    slice_bytes: int = _SLICE_BYTES,
) -> Column:
    """Apply ``func`` to Arrow slices of ``input_cols``, returning a ``schema_ddl`` struct."""
    ship_library(spark)
    schema = StructType.fromDDL(schema_ddl)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows_per_slice = max(1, len(batch) * slice_bytes // max(batch.nbytes, 1))
            for start in range(0, len(batch), rows_per_slice):
                columns = func(*batch.slice(start, rows_per_slice).flatten())
                yield pa.StructArray.from_arrays(list(columns), schema.names)
        # The Python worker is reused by other steps, which cannot use memory held by Arrow's pool.
        pa.default_memory_pool().release_unused()

    # The UDF is deterministic. The flag only stops Spark from re-evaluating it for a filter.
    return arrow_udf(process_batches, schema).asNondeterministic()(struct(*input_cols))


def apply_per_document(
    spark: SparkSession,
    func: Callable[..., tuple],
    schema_ddl: str,
    *input_cols: Column | str,
) -> Column:
    """Apply ``func`` to each row of ``input_cols``, returning a ``schema_ddl`` struct."""
    types = [field.type for field in to_arrow_type(StructType.fromDDL(schema_ddl))]

    def process_slice(*columns: pa.Array) -> Iterable[pa.Array]:
        return map(pa.array, zip(*(func(*row) for row in iter_rows(columns))), types)

    return apply_per_slice(spark, process_slice, schema_ddl, *input_cols)


def iter_rows(columns: Iterable[pa.Array]) -> Iterator[tuple]:
    """Iterate over Arrow columns row by row, converting numeric lists to NumPy arrays."""
    return zip(*(map(_to_python, column) for column in columns))


def _to_python(scalar: pa.Scalar) -> object:
    if isinstance(scalar, pa.ListScalar) and scalar.is_valid:
        return scalar.values.to_numpy()
    return scalar.as_py()


def run_start_mask(*columns: pa.Array) -> np.ndarray:
    """Flag rows that differ from the previous row in any column. Columns must not contain nulls."""
    is_run_start = np.arange(len(columns[0])) == 0
    for column in columns:
        is_run_start[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(
            zero_copy_only=False
        )
    return is_run_start
