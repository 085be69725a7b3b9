"""Exactly-once processing of landed responses, including late and duplicate deliveries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ritornel.functions.dates import day_of
from ritornel.operators.joins import skew_join
from ritornel.sources.landing import ERROR_COLUMN, Feed, extract_errors
from ritornel.sources.scratch import materialize
from ritornel.sources.store import Append, Version, Write


def distinct_days(df: DataFrame, column: str) -> list[str]:
    """Collect the sorted distinct dates in a date or timestamp column, for partition pruning."""
    days = df.select(day_of(column).alias("day")).dropna().distinct()
    return sorted(row.day for row in days.selectExpr("string(day) AS day").collect())


@dataclass(frozen=True)
class Ledger:
    """A state table of the response ids that a job has processed.

    It is published atomically with the job's output, so a response is either both processed and
    recorded, or neither. Responses can arrive arbitrarily late, so ids never expire. Duplicates
    share their ``fetched_at``, so a batch is checked only against its own date partitions.
    """

    table: str
    id_column: str

    def unseen(self, version: Version, responses: DataFrame) -> DataFrame:
        """Filter already deduplicated responses to the unprocessed ones, and materialize them."""
        responses = materialize(responses)
        if self.table not in version.tables:
            return responses
        processed_df = version.read(self.table, distinct_days(responses, "fetched_at"))
        return materialize(responses.join(processed_df, self.id_column, "left_anti"))

    def record(self, responses: DataFrame) -> dict[str, Write]:
        """Build the write that marks these responses as processed."""
        entries = responses.select(
            self.id_column, day_of("fetched_at").alias("fetch_date")
        )
        return {self.table: Append(entries, "fetch_date")}


@dataclass(frozen=True)
class FileLedger:
    """A state table of the landed files that a job has read, so that later runs skip them.

    Files are identified by path, size and modification time, so a replaced file is read again.
    """

    table: str
    feed: Feed

    def unread(
        self, version: Version, landing: str
    ) -> tuple[DataFrame, dict[str, Write]]:
        """Return the rows of unprocessed files, and the write that marks the files as processed."""
        spark = version.store.spark
        files = self.feed.files(spark, landing)
        if self.table in version.tables:
            files = files.join(version.read(self.table), files.columns, "anti")
        paths = [file.path for file in files.select("path").collect()]
        return self.feed.read_files(spark, paths), {self.table: Append(files)}


def build_bad_line_writes(
    version: Version, table: str, landed_df: DataFrame
) -> dict[str, Write]:
    """Build the write that quarantines bad lines, or no write if there is no JSON Lines input.

    Malformed lines have no id, so they are not deduplicated. However, each file's lines are
    quarantined only once, even if both a batch job and a stream read it. The output is partitioned
    by the file's landing date.
    """
    if ERROR_COLUMN not in landed_df.columns:
        return {}
    utc_day = expr("date_from_unix_date(int(unix_seconds(landed_at) div 86400))")
    bad_lines = extract_errors(landed_df).withColumn("landing_date", utc_day)
    if version.partitions(table):
        bad_lines = materialize(bad_lines)
        existing_df = version.read(table, distinct_days(bad_lines, "landing_date"))
        join_keys = ["file", "landed_at"]
        bad_lines = skew_join(
            bad_lines, existing_df.select(*join_keys).distinct(), join_keys, "anti"
        )
    return {table: Append(bad_lines, "landing_date")}
