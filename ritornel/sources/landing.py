"""Batch and streaming readers for landed responses in Parquet or JSON Lines format.

A landing folder stores a feed as ``<name>.parquet``, ``<name>.jsonl`` or both, each a file or a
folder of files. Each line is a JSON object with one field per column. A crashed fetcher can leave
truncated lines, so bad lines never fail a job. Instead, the readers add a ``fault`` column that is
null for valid rows and otherwise holds the ``reason``, the raw ``line``, the source ``file`` and
the file's ``landed_at`` time.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    is_valid_utf8,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    when,
)

from ritornel.functions.dates import parse_fetch_time
from ritornel.functions.json_bodies import (
    MALFORMED,
    get_envelope_field,
    failure_reason,
    parse_envelope,
)
from ritornel.operators.frames import union_all
from ritornel.schemas import Table
from ritornel.sources import files, tables
from ritornel.sources.lines import parse_lines, with_file_metadata

ERROR_COLUMN = "fault"
ERROR_TYPE = "STRUCT<reason: STRING, line: STRING, file: STRING, landed_at: TIMESTAMP>"

# The line is not a single, complete JSON object in valid UTF-8.
BAD_LINE = "bad_line"
# A required field is missing or has the wrong type.
BAD_FIELD = "bad_member"


def _decode_passthrough(rows: DataFrame) -> DataFrame:
    return rows.withColumn("reason", lit(None).cast("string"))


@dataclass(frozen=True)
class Feed:
    """A source for one type of landed response.

    Attributes:
        table: the response schema, whose first column identifies a fetch. Each line contains the
            required columns and a ``body``, the service's raw response as a JSON string or as JSON.
        decode: derives the remaining columns from ``body``, setting ``reason`` on failure.
    """

    table: Table
    decode: Callable[[DataFrame], DataFrame] = _decode_passthrough

    @property
    def lines_name(self) -> str:
        """The name of the feed's JSON Lines file or folder within a landing folder."""
        return f"{self.table.name}.jsonl"

    def read(self, spark: SparkSession, landing: str) -> DataFrame:
        """Read all landed rows. JSON Lines are parsed once, eagerly; only they add ``fault``."""
        has_parquet, has_jsonl = self._formats(spark, landing)
        dfs = [tables.scan_table(spark, landing, self.table)] if has_parquet else []
        if has_jsonl:
            dfs.append(self._read_lines(spark, [f"{landing}/{self.lines_name}"]))
        return union_all(dfs)

    def read_responses(self, spark: SparkSession, landing: str) -> DataFrame:
        """Read all landed responses, for plans that do not report on bad lines."""
        return self.responses(self.read(spark, landing))

    def stream(
        self, spark: SparkSession, landing: str, max_files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream files of both formats as they land. A file must not change once it is visible."""
        reader = tables.create_file_stream_reader(spark, max_files_per_batch).option(
            "recursiveFileLookup", True
        )
        jsonl_df = self._parse(
            with_file_metadata(reader.text(f"{landing}/{{{self.lines_name}}}"))
        )
        parquet_df = tables.stream_table(
            spark, landing, self.table, max_files_per_batch
        )
        return union_all([parquet_df, jsonl_df])

    def files(self, spark: SparkSession, landing: str) -> DataFrame:
        """List each file's ``path``, ``modificationTime`` and ``length`` without opening it."""
        formats = zip(
            (tables.file_name(self.table), self.lines_name),
            self._formats(spark, landing),
        )
        paths = [f"{landing}/{name}" for name, is_present in formats if is_present]
        files_df = spark.read.format("binaryFile").load(paths, recursiveFileLookup=True)
        return files_df.select("path", "modificationTime", "length")

    def read_files(self, spark: SparkSession, paths: Sequence[str]) -> DataFrame:
        """Read only the given feed files, as ``read`` does. ``paths`` may be empty."""
        jsonl_paths = {path for path in paths if f"/{self.lines_name}/" in f"{path}/"}
        dfs = [tables.scan_files(spark, sorted(set(paths) - jsonl_paths), self.table)]
        if jsonl_paths:
            dfs.append(
                self._read_lines(spark, sorted(map(tables.literal_path, jsonl_paths)))
            )
        return union_all(dfs)

    def responses(self, landed_df: DataFrame) -> DataFrame:
        """Return the rows that represent a fetch, failed or not, with the table's columns."""
        return landed_df.dropna(subset=self.table.columns[0]).drop(ERROR_COLUMN)

    def _formats(self, spark: SparkSession, landing: str) -> tuple[bool, bool]:
        names = tables.file_name(self.table), self.lines_name
        has_parquet, has_jsonl = (
            files.exists(spark, f"{landing}/{name}") for name in names
        )
        if not (has_parquet or has_jsonl):
            raise FileNotFoundError(
                f"{landing} holds neither {names[0]} nor {names[1]}"
            )
        return has_parquet, has_jsonl

    def _read_lines(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        return parse_lines(spark, paths, self._parse, recursiveFileLookup=True)

    def _parse(self, lines: DataFrame) -> DataFrame:
        """Parse lines into the table's columns and ``fault``. Invalid lines set only ``fault``."""
        line, envelope = col("value"), col("envelope")
        required_fields = {
            field.name: field.dataType
            for field in self.table.fields
            if not field.nullable
        }
        typed_columns = {
            name: get_envelope_field(envelope, name).try_cast(data_type)
            for name, data_type in required_fields.items()
        }
        typed_columns["fetched_at"] = parse_fetch_time(
            get_envelope_field(envelope, "fetched_at")
        )
        has_invalid_field = greatest(*map(isnull, required_fields))
        is_malformed = ~is_valid_utf8(line) | (
            failure_reason(envelope, line) == MALFORMED
        )
        parsed_df = (
            lines.filter(line.rlike(r"\S"))
            .withColumn(
                "envelope", parse_envelope(line, *required_fields, "body", as_text=True)
            )
            .withColumns(
                {**typed_columns, "body": get_envelope_field(envelope, "body")}
            )
            .withColumn(
                "line_reason",
                when(is_malformed, BAD_LINE).when(has_invalid_field, BAD_FIELD),
            )
        )
        is_valid = isnull("line_reason")
        return self.decode(parsed_df).select(
            *(when(is_valid, col(name)).alias(name) for name in self.table.columns),
            _build_error_struct(coalesce("line_reason", "reason")),
        )


def extract_errors(landed_df: DataFrame) -> DataFrame:
    """Return the flattened ``fault`` struct for each landed row that has one."""
    return landed_df.dropna(subset=ERROR_COLUMN).select(f"{ERROR_COLUMN}.*")


def _build_error_struct(reason: Column) -> Column:
    # A line may be truncated mid-character, and other tools reject Parquet with invalid UTF-8.
    line = make_valid_utf8("value")
    error_struct = struct(reason, line, "file_path", "file_modification_time").cast(
        ERROR_TYPE
    )
    return when(reason.isNotNull(), error_struct).alias(ERROR_COLUMN)
