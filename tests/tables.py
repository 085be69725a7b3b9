"""Helpers for writing small test tables."""

import json
from datetime import datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ritornel.schemas import (
    CATALOG_TABLES,
    CRAWL_RESPONSE,
    POPULARITY_PAYLOAD,
    SEARCH_RESPONSE,
)

TABLES = {
    table.name: table
    for table in (
        *CATALOG_TABLES.values(),
        CRAWL_RESPONSE,
        POPULARITY_PAYLOAD,
        SEARCH_RESPONSE,
    )
}

LOOKUP_TABLES = {
    "music_service": [(1, "Delta"), (2, "Sigma"), (3, "lambda"), (4, "tau")],
    "pop_measure_type": [
        (1, "rank", 1),
        (2, "score", 2),
        (3, "plays", 3),
        (4, "listeners", 3),
        (5, "stars", 4),
    ],
}


def make_timestamp(day: int, minute: float = 0) -> datetime:
    """Return a timestamp on the given day of December 2023; days past 31 roll over into 2024."""
    return datetime(2023, 12, 1) + timedelta(days=day - 1, minutes=minute)


def make_response(
    response_id: int, kind: str, key: object, body: object, minute: float = 0
) -> tuple:
    """Build a crawl response row. A dict body is serialized to JSON; any other is used as is."""
    source_id = {"chart": 1, "album": 1, "playlist": 2, "tag": 3}.get(
        kind.split("_")[0], 4
    )
    text = json.dumps(body) if isinstance(body, dict) else body
    return response_id, source_id, kind, str(key), make_timestamp(40, minute), text


def land_rows(data_dir: Path | str, name: str, rows: list[tuple]) -> None:
    """Atomically append a Parquet file to a table, so streams never read a partial file."""
    schema = to_arrow_schema(StructType(list(TABLES[name].fields)).toNullable())
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    target = Path(data_dir) / f"{name}.parquet"
    target.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, target / "_unfinished")
    (target / "_unfinished").rename(target / f"{uuid4().hex}.parquet")


def to_json_line(name: str, row: tuple) -> str:
    """Serialize a row in the fetcher's format. A search body holds its tracks, or an error if null."""
    record = dict(zip(TABLES[name].columns, row))
    if name == SEARCH_RESPONSE.name:
        tracks = record.pop("tracks", None)
        record["body"] = json.dumps(
            {"error": 502} if tracks is None else {"tracks": tracks}
        )
    return json.dumps(record, default=datetime.isoformat, ensure_ascii=False)


def land_lines(data_dir: Path | str, name: str, lines: list[tuple | str]) -> None:
    """Append a JSON Lines file to a feed. Tuples are serialized; strings are written verbatim."""
    target = Path(data_dir) / f"{name}.jsonl"
    target.mkdir(parents=True, exist_ok=True)
    serialized_lines = (
        line if isinstance(line, str) else to_json_line(name, line) for line in lines
    )
    (target / "_unfinished").write_text("\n".join(serialized_lines), encoding="utf-8")
    (target / "_unfinished").rename(target / f"{uuid4().hex}.jsonl")


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all tables, empty unless rows are given. Missing trailing columns are null."""
    assert set(tables) <= set(TABLES)
    for name in TABLES:
        land_rows(data_dir, name, tables.get(name, []))
    return str(data_dir)
