"""Read landed crawl responses: eight kinds of raw JSON body, each fetched one or more times."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    get_json_object,
    isnull,
    lit,
    max_by,
    md5,
    nvl,
    nvl2,
    regexp_extract,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from ritornel.functions.dates import parse_fetch_time
from ritornel.functions.json_bodies import (
    failure_reason,
    is_valid_body,
    parse_body,
    parse_envelope,
)
from ritornel.operators.frames import constant_rows
from ritornel.operators.joins import skew_join
from ritornel.schemas import CRAWL_RESPONSE
from ritornel.services import CHART_SERVICE, LIST_SERVICE, PLAYLIST_SERVICE, TAG_SERVICE
from ritornel.sources import files
from ritornel.sources.lines import parse_lines, with_file_metadata
from ritornel.sources.scratch import materialize
from ritornel.sources.tables import (
    conform_to_schema,
    file_name,
    create_file_stream_reader,
    scan_table,
    stream_table,
)

_ID_LIST_TYPE = "STRUCT<data: ARRAY<STRUCT<id: STRING>>>"
_ARTIST_TYPE = "STRUCT<name: STRING>"

# Body schema for each response kind. Ids are read as strings, whether or not a service quotes them.
BODY_SCHEMAS = {
    "chart": f"tracks {_ID_LIST_TYPE}, albums {_ID_LIST_TYPE}",
    "album": f"id STRING, tracks {_ID_LIST_TYPE}",
    "chart_track": f"id STRING, title STRING, release_date STRING, rank BIGINT, artist {_ARTIST_TYPE}",
    "playlist_index": "offset STRING, next STRING, items ARRAY<STRUCT<uri: STRING, name: STRING>>",
    "playlist_page": "next STRING, items ARRAY<STRUCT<track: STRUCT<id: STRING>>>",
    "playlist_track": (
        f"id STRING, name STRING, popularity BIGINT, artists ARRAY<{_ARTIST_TYPE}>, "
        "album STRUCT<release_date: STRING, release_date_precision: STRING>"
    ),
    "tag_page": (
        "tracks STRUCT<`@attr`: STRUCT<page: STRING, totalPages: STRING>, "
        f"track: ARRAY<STRUCT<name: STRING, mbid: STRING, artist: {_ARTIST_TYPE}>>>"
    ),
    "list_track": (
        f"id STRING, name STRING, popularity BIGINT, artists ARRAY<{_ARTIST_TYPE}>, "
        "album STRUCT<release_date: STRING>"
    ),
}

# Path to the array of entries, for the response kinds that contain one.
ENTRY_ARRAY_PATHS = {
    "chart": "tracks.data",
    "album": "tracks.data",
    "playlist_index": "items",
    "playlist_page": "items",
    "tag_page": "tracks.track",
}

KINDS_BY_SERVICE = {
    CHART_SERVICE: ("chart", "album", "chart_track"),
    PLAYLIST_SERVICE: ("playlist_index", "playlist_page", "playlist_track"),
    TAG_SERVICE: ("tag_page",),
    LIST_SERVICE: ("list_track",),
}

# Response kinds whose request key is the id in the body.
_KINDS_KEYED_BY_ID = ("album", "chart_track", "playlist_track")

UNKNOWN_KIND = "unknown_kind"

_LINE_SCHEMA = "value STRING, kind STRING"


def source_id_for_kind(kind: Column) -> Column:
    """Map a request kind to its service's ``source_id``, or to null if the kind is unknown."""
    cases = (
        when(kind.isin(*kinds), service) for service, kinds in KINDS_BY_SERVICE.items()
    )
    return coalesce(*cases).cast("long").alias("source_id")


def get_unknown_kind_rejects(crawl: DataFrame) -> DataFrame:
    """Return the landed lines with no known service, as rejected requests."""
    unknown_df = crawl.filter(isnull("source_id"))
    return unknown_df.select("kind", "request_key", lit(UNKNOWN_KIND).alias("reason"))


def with_failure_reason(responses: DataFrame) -> DataFrame:
    """Add a ``reason`` column stating why ``body`` is invalid, or null if it is valid."""
    return (
        responses.withColumn("envelope", parse_envelope(col("body")))
        .withColumn("reason", failure_reason(col("envelope"), col("body")))
        .drop("envelope")
    )


def get_failed_responses(responses: DataFrame) -> DataFrame:
    """Return the malformed and error responses, with their raw ``body`` and a ``reason``."""
    return with_failure_reason(responses.filter(~is_valid_body(col("body"))))


def parse_valid_responses(responses: DataFrame, kind: str) -> DataFrame:
    """Return all valid responses of one kind, with ``body`` parsed using that kind's schema."""
    body = col("body")
    valid_df = responses.filter((col("kind") == kind) & is_valid_body(body))
    return valid_df.withColumn("body", parse_body(body, BODY_SCHEMAS[kind]))


def get_latest_responses(crawl: DataFrame, kind: str) -> DataFrame:
    """Return the latest valid response per request of one kind, deduplicating redeliveries."""
    latest = max_by(struct("source_id", "body"), struct("fetched_at", "response_id"))
    return (
        parse_valid_responses(crawl, kind)
        .groupBy("request_key")
        .agg(latest.alias("newest"))
        .select(lit(kind).alias("kind"), "request_key", "newest.*")
    )


def _extract_bodies(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        "coalesce(kind, '') AS kind",
        "make_valid_utf8(value) AS body",
        "CAST(file_modification_time AS timestamp_ntz) AS written_at",
    )


def _read_kind_partitions(
    spark: SparkSession, landing: str, parse: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Read and parse the ``kind=*`` partitions, ignoring the rest of the landing folder."""
    if not files.find_max_name(spark, f"{landing}/kind=*/[!._]*"):
        schema = StructType.fromDDL(f"{_LINE_SCHEMA}, file_modification_time TIMESTAMP")
        return parse(constant_rows(spark, [], schema))
    return parse_lines(
        spark, [f"{landing}/kind=*"], parse, _LINE_SCHEMA, basePath=landing
    )


def read_crawl_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the JSON Lines files in ``<folder>/kind=<kind>/`` into ``kind`` and ``body`` columns."""
    if not files.exists(spark, folder):
        raise FileNotFoundError(f"There is no folder {folder}")
    return _read_kind_partitions(spark, folder, _extract_bodies).select("kind", "body")


def read_crawl(spark: SparkSession, landing: str) -> DataFrame:
    """Read crawl responses from a landing folder's response table, JSON Lines partitions, or both.

    The preferred line format is ``{"request_key": ..., "fetched_at": ..., "body": ...}``, with the
    body as JSON or as a string, plus an optional ``response_id`` and ``source_id``. A missing
    ``response_id`` defaults to a content hash, so identical lines are duplicates of one response.
    A missing ``fetched_at`` defaults to the earliest file modification time among its duplicates.
    For an unwrapped body, the request key is derived from the body: the id for an album or a chart
    or playlist track, the tag and page number for a tag page, and otherwise a content hash. Lines
    whose kind has no known service have a null ``source_id``; the jobs reject them.
    """
    names = files.list_names(spark, landing)
    if not any(name.startswith("kind=") for name in names):
        return scan_table(spark, landing, CRAWL_RESPONSE)
    responses = _fill_missing_fetched_at(
        _read_kind_partitions(spark, landing, _lines_to_responses)
    )
    if file_name(CRAWL_RESPONSE) in names:
        return responses.union(scan_table(spark, landing, CRAWL_RESPONSE))
    return responses


def stream_crawl(
    spark: SparkSession, landing: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream crawl responses as files land. This is the streaming counterpart of ``read_crawl``.

    A stream cannot look up earlier duplicates, so a line without a timestamp counts once per file.
    """
    kind = regexp_extract("file_path", ".*/kind=([^/]*)/", 1)
    reader = create_file_stream_reader(spark, max_files_per_batch).option(
        "recursiveFileLookup", True
    )
    lines = with_file_metadata(reader.text(f"{landing}/kind=*"))
    responses = _lines_to_responses(lines.withColumn("kind", kind))
    fallback_columns = {
        "response_id": nvl2(
            "fetched_at", "response_id", xxhash64("response_id", "written_at")
        ),
        "fetched_at": coalesce("fetched_at", "written_at"),
    }
    jsonl_df = conform_to_schema(
        responses.withColumns(fallback_columns), CRAWL_RESPONSE
    )
    return stream_table(spark, landing, CRAWL_RESPONSE, max_files_per_batch).union(
        jsonl_df
    )


def _lines_to_responses(lines: DataFrame) -> DataFrame:
    fields = ("response_id", "source_id", "request_key", "fetched_at", "body")
    parsed_line = parse_body(
        col("body"), ", ".join(f"{field} STRING" for field in fields)
    )
    is_wrapped = col("line.request_key").isNotNull() & is_valid_body(col("body"))

    def get_field_or_default(
        field: str, data_type: str, *fallbacks: Column | str
    ) -> Column:
        return coalesce(col(f"line.{field}").try_cast(data_type), *fallbacks).alias(
            field
        )

    return (
        _extract_bodies(lines)
        .withColumns({"line": parsed_line, "content": xxhash64("kind", "body")})
        .withColumn("line", when(is_wrapped, col("line")))
        .withColumn("body", expr("nvl2(line, line.body, body)"))
        .select(
            get_field_or_default("response_id", "long", "content"),
            get_field_or_default("source_id", "long", source_id_for_kind(col("kind"))),
            "kind",
            get_field_or_default("request_key", "string", _derive_request_key()),
            parse_fetch_time(col("line.fetched_at")).alias("fetched_at"),
            "written_at",
            "body",
        )
    )


def _fill_missing_fetched_at(responses: DataFrame) -> DataFrame:
    """Fill null ``fetched_at`` with the response's earliest write time, so duplicates match."""
    deliveries = responses.filter("fetched_at IS NULL").groupBy("response_id")
    write_times = deliveries.agg(
        F.min("written_at").alias("first"), F.max("written_at").alias("last")
    )
    joined_df = skew_join(
        responses,
        materialize(write_times.filter("first < last")),
        "response_id",
        "left",
    )
    fetched_at = coalesce("fetched_at", "first", "written_at")
    return conform_to_schema(
        joined_df.withColumn("fetched_at", fetched_at), CRAWL_RESPONSE
    )


def _derive_request_key() -> Column:
    kind = col("kind")
    pagination_schema = "tracks STRUCT<`@attr`: STRUCT<tag: STRING, page: STRING>>"
    page = parse_body(col("body"), pagination_schema)["tracks"]["@attr"]
    return coalesce(
        when(kind.isin(*_KINDS_KEYED_BY_ID), get_json_object("body", "$.id")),
        when(kind == "tag_page", concat(nvl(page.tag, lit("")), lit("@"), page.page)),
        concat(lit("line "), md5("body")),
    )
