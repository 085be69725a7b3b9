"""Read text files line by line, tolerating corrupt compressed files.

Spark either fails on a corrupt file or, with ``ignoreCorruptFiles``, silently skips whatever it
cannot read, even on a transient network error. Files are therefore read strictly, and only those
that fail to decompress are handled separately. Valid files add no overhead; each corrupt file
restarts the scan.
"""

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from ritornel.operators.frames import union_all
from ritornel.sources.scratch import materialize

_log = logging.getLogger(__name__)

_CODEC_PACKAGE_PREFIX = "org.apache.hadoop.io.compress."


class _CorruptFile(NamedTuple):
    """A file that fails to decompress. If it is only truncated, its leading data is recoverable."""

    file: str
    is_cut_short: bool


def with_file_metadata(lines: DataFrame) -> DataFrame:
    """Add ``file_path`` and ``file_modification_time`` columns to a file scan."""
    return lines.select("*", "_metadata.file_path", "_metadata.file_modification_time")


def parse_lines(
    spark: SparkSession,
    paths: list[str],
    parse: Callable[[DataFrame], DataFrame],
    schema: str = "value STRING",
    **options: str | bool,
) -> DataFrame:
    """Apply ``parse`` to the files' lines and materialize the result.

    ``parse`` receives the lines with the columns added by ``with_file_metadata``. A corrupt file
    yields the placeholder line ``damaged file <path>``, which is invalid JSON and is quarantined
    like any malformed line. If the file is only truncated, its complete lines are also kept.
    ``schema`` may include partition columns.
    """

    def scan(**extra_options: bool) -> DataFrame:
        return with_file_metadata(
            spark.read.load(paths, "text", schema, **options, **extra_options)
        )

    def scan_with_recovery(corrupt_files: Sequence[_CorruptFile]) -> DataFrame:
        strict_df = scan()
        if not corrupt_files:
            return strict_df
        file_path = col("file_path")
        is_corrupt = file_path.isin([entry.file for entry in corrupt_files])
        is_truncated = file_path.isin(
            [entry.file for entry in corrupt_files if entry.is_cut_short]
        )
        placeholder_df = (
            with_file_metadata(spark.read.load(paths, "binaryFile", **options))
            .filter(is_corrupt)
            .withColumn("value", concat(lit("damaged file "), file_path))
            .to(strict_df.schema.toNullable())
        )
        recovered_df = scan(ignoreCorruptFiles=True).filter(is_truncated)
        return union_all([strict_df.filter(~is_corrupt), recovered_df, placeholder_df])

    known_corrupt_files: list[_CorruptFile] = []
    while True:
        try:
            return materialize(parse(scan_with_recovery(known_corrupt_files)))
        except Py4JJavaError as error:
            corrupt_file = _find_corrupt_file(error)
            if corrupt_file is None or corrupt_file in known_corrupt_files:
                raise
            _log.warning(
                "%s cannot be decompressed to its end, and is set aside",
                corrupt_file.file,
            )
            known_corrupt_files.append(corrupt_file)


def _find_corrupt_file(error: Py4JJavaError) -> _CorruptFile | None:
    """Return the file that failed to decompress, or None if the scan failed for another reason."""
    file_path, cause = None, error.java_exception
    while (next_cause := cause.getCause()) is not None:
        is_spark_exception = (
            cause.getClass().getName() == "org.apache.spark.SparkException"
        )
        if is_spark_exception and (cause.getCondition() or "").startswith(
            "FAILED_READ_FILE"
        ):
            file_path = cause.getMessageParameters()["path"]
        cause = next_cause
    frames = cause.getStackTrace()
    if not (
        file_path
        and frames
        and frames[0].getClassName().startswith(_CODEC_PACKAGE_PREFIX)
    ):
        return None
    is_truncated = cause.getClass().getName() == "java.io.EOFException"
    # The error's URI includes an empty authority, which a scan's ``file_path`` omits.
    return _CorruptFile(file_path.replace(":///", ":/", 1), is_truncated)
