"""Schemas and keys for the catalog tables and the landed service responses."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition.

    Attributes:
        key: the primary key; empty if duplicate rows are allowed.
        text_limits: the expected maximum length of text columns. Longer values are counted when a
            catalog is created, but never truncated.
        extras: columns that the loaders populate but that are optional in imported files.
        day_of: the timestamp column from which the partition column ``pop_date`` is derived.
    """

    name: str
    fields: tuple[StructField, ...]
    key: tuple[str, ...] = ()
    text_limits: Mapping[str, int] = field(default_factory=dict)
    extras: tuple[StructField, ...] = ()
    day_of: str | None = None

    @property
    def columns(self) -> list[str]:
        return [column.name for column in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType([*self.fields, *self.extras])

    @property
    def stored_schema(self) -> StructType:
        return self.schema.add("pop_date", DateType()) if self.day_of else self.schema


def _required(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=False)


def _nullable(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=True)


MUSIC_SERVICE = Table(
    "music_service",
    (_required("source_id", BIGINT), _required("name", TEXT)),
    key=("source_id",),
    text_limits={"name": 45},
)
POP_MEASURE_TYPE = Table(
    "pop_measure_type",
    (
        _required("pop_measure_type_id", BIGINT),
        _required("type_name", TEXT),
        _nullable("source_id", BIGINT),
    ),
    key=("pop_measure_type_id",),
    text_limits={"type_name": 45},
)
COMPOSER = Table(
    "composer",
    (_required("composer_id", BIGINT), _required("composer_name", TEXT)),
    key=("composer_id",),
    text_limits={"composer_name": 250},
)
PERFORMER = Table(
    "performer",
    (_required("performer_id", BIGINT), _required("performer_name", TEXT)),
    key=("performer_id",),
    text_limits={"performer_name": 250},
)
SONG = Table(
    "song",
    (
        _required("song_id", BIGINT),
        _nullable("composer_id", BIGINT),
        _nullable("title", TEXT),
        _nullable("year", IntegerType()),
    ),
    key=("song_id",),
    text_limits={"title": 250},
)
RECORDING = Table(
    "recording",
    (
        _required("recording_id", BIGINT),
        _required("song_id", BIGINT),
        _nullable("recorded_date", DateType()),
    ),
    key=("recording_id",),
    extras=(_nullable("date_precision", TEXT),),
)
RECORDING_PERFORMER = Table(
    "recording_performer",
    (_required("recording_id", BIGINT), _required("performer_id", BIGINT)),
    key=("recording_id", "performer_id"),
)
RECORDING_SOURCE = Table(
    "recording_source",
    (
        _required("recording_id", BIGINT),
        _required("source_id", BIGINT),
        _required("source_song_id", TEXT),
    ),
    text_limits={"source_song_id": 50},
)
POPULARITY_MEASURE = Table(
    "popularity_measure",
    (
        _required("popularity_measure_id", BIGINT),
        _required("pop_measure_type_id", BIGINT),
        _nullable("date", TIMESTAMP),
        _nullable("value", BIGINT),
        _required("recording_id", BIGINT),
    ),
    key=("popularity_measure_id",),
    day_of="date",
)

CATALOG_TABLES = {
    table.name: table
    for table in (
        COMPOSER,
        PERFORMER,
        SONG,
        RECORDING,
        RECORDING_PERFORMER,
        RECORDING_SOURCE,
        POPULARITY_MEASURE,
        MUSIC_SERVICE,
        POP_MEASURE_TYPE,
    )
}


class ForeignKey(NamedTuple):
    """A column that references a parent table. Not enforced, so orphaned rows are possible."""

    child: str
    column: str
    parent: str


FOREIGN_KEYS = (
    ForeignKey("song", "composer_id", "composer"),
    ForeignKey("recording", "song_id", "song"),
    ForeignKey("recording_performer", "recording_id", "recording"),
    ForeignKey("recording_performer", "performer_id", "performer"),
    ForeignKey("recording_source", "recording_id", "recording"),
    ForeignKey("recording_source", "source_id", "music_service"),
    ForeignKey("popularity_measure", "recording_id", "recording"),
    ForeignKey("popularity_measure", "pop_measure_type_id", "pop_measure_type"),
    ForeignKey("pop_measure_type", "source_id", "music_service"),
)

# Surrogate keys assigned by the jobs.
ID_COLUMNS = (
    "composer_id",
    "performer_id",
    "song_id",
    "recording_id",
    "popularity_measure_id",
)

# A track id is scoped to its service and is always compared exactly.
TRACK_KEY = ["source_id", "source_song_id"]

# Identifies a time series: one recording's readings for one measure.
SERIES_KEY = ["recording_id", "pop_measure_type_id"]

# Grouping key within which readings are ranked.
MEASURE_DAY_KEY = ["pop_measure_type_id", "pop_date"]

# Landed responses are delivered at least once: the first column is the deduplication key.
POPULARITY_PAYLOAD = Table(
    "popularity_payload",
    (
        _required("payload_id", BIGINT),
        _required("source_id", BIGINT),
        _required("source_song_id", TEXT),
        _required("fetched_at", TIMESTAMP),
        _nullable("body", TEXT),
    ),
)
CRAWL_RESPONSE = Table(
    "crawl_response",
    (
        _required("response_id", BIGINT),
        _required("source_id", BIGINT),
        _required("kind", TEXT),
        _required("request_key", TEXT),
        _required("fetched_at", TIMESTAMP),
        _nullable("body", TEXT),
    ),
)
_ARTIST = StructType([_nullable("name", TEXT)])
_SEARCH_HIT = StructType(
    [_nullable("id", TEXT), _nullable("artists", ArrayType(_ARTIST))]
)
SEARCH_RESPONSE = Table(
    "search_response",
    (
        _required("search_id", BIGINT),
        _required("query", TEXT),
        _required("fetched_at", TIMESTAMP),
        _nullable("tracks", StructType([_nullable("items", ArrayType(_SEARCH_HIT))])),
    ),
)
