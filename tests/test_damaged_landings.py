"""Tests for corrupt landing files and timestamp edge cases. All corruption is synthetic."""

import gzip
import zlib
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from ritornel.functions.dates import parse_fetch_time
from ritornel.plans.snapshot import jobs as snapshot
from ritornel.sources.catalog_store import attach_folder
from ritornel.sources.crawl import (
    get_failed_responses,
    get_latest_responses,
    read_crawl,
    read_crawl_lines,
)
from ritornel.sources.landing import extract_errors
from ritornel.sources.lines import parse_lines
from ritornel.sources.payloads import PAYLOAD_FEED
from ritornel.streaming.snapshot import stream_snapshot
from tests.comparison import collect_sorted_rows
from tests.tables import make_timestamp, to_json_line, land_lines

PAYLOAD = "popularity_payload"
READINGS = "popularity_measure"


def make_payload_line(
    payload_id: int, fetched_at: object = make_timestamp(1), track: str = "a"
) -> str:
    return to_json_line(
        PAYLOAD, (payload_id, 1, track, fetched_at, f'{{"rank": {payload_id}}}')
    )


def gzip_payloads(payload_ids: range) -> bytes:
    return gzip.compress(
        "".join(
            f"{make_payload_line(payload_id)}\n" for payload_id in payload_ids
        ).encode()
    )


def truncate_gzip(data: bytes) -> tuple[bytes, int]:
    """Return the first half of a gzip file and the number of complete lines it contains."""
    truncated = data[: len(data) // 2]
    return truncated, zlib.decompressobj(wbits=31).decompress(truncated).count(b"\n")


def land_file(folder: Path | str, name: str, data: bytes) -> None:
    file = Path(folder) / name
    file.parent.mkdir(exist_ok=True)
    file.write_bytes(data)


def test_corrupt_file_recovery_keeps_only_complete_lines_of_truncated_files(
    spark, tmp_path
):
    truncated, num_complete_lines = truncate_gzip(gzip_payloads(range(100, 5000)))
    compressed = gzip_payloads(range(9000, 9010))
    corrupt_files = {
        "cut [1] 5%.gz": truncated,
        "checksum.gz": compressed[:-8] + bytes(4) + compressed[-4:],
        "plain.gz": make_payload_line(9999).encode(),
    }
    for name, data in {**corrupt_files, "sound.gz": gzip_payloads(range(2))}.items():
        land_file(tmp_path, f"{PAYLOAD}.jsonl/{name}", data)

    landed_df = PAYLOAD_FEED.read(spark, str(tmp_path))
    ids = [
        payload_id
        for (payload_id,) in collect_sorted_rows(
            PAYLOAD_FEED.responses(landed_df), "payload_id"
        )
    ]
    assert sorted(ids) == [0, 1, *range(100, 100 + num_complete_lines)]
    quarantined = collect_sorted_rows(
        extract_errors(landed_df), "reason", "line", "file"
    )
    assert (
        len({file for *_, file in quarantined})
        == len(quarantined)
        == len(corrupt_files)
    )
    assert all(row[:2] == ("bad_line", f"damaged file {row[2]}") for row in quarantined)


def test_truncated_file_is_quarantined_once_and_fully_loaded_on_redelivery(
    store, folder_of
):
    folder = folder_of(recording_source=[(7, 1, "a")])
    intact = gzip_payloads(range(500))
    attach_folder(store, folder)
    truncated, num_complete_lines = truncate_gzip(intact)
    for data, expected_count in ((truncated, num_complete_lines), (intact, 500)):
        land_file(folder, f"{PAYLOAD}.jsonl/night.gz", data)
        version = snapshot.take_snapshot(store, folder)
        assert sorted(collect_sorted_rows(version.read(READINGS), "value")) == [
            (n,) for n in range(expected_count)
        ]
        assert version.read(snapshot.BAD_PAYLOAD_LINES).count() == 1


def test_stream_fails_on_truncated_file_and_recovers_on_redelivery(
    spark, store, folder_of
):
    folder = folder_of(recording_source=[(7, 1, "a")])
    intact = gzip_payloads(range(500))
    initial_version = attach_folder(store, folder)
    land_file(folder, f"{PAYLOAD}.jsonl/night.gz", truncate_gzip(intact)[0])
    with pytest.raises(PySparkException, match="night.gz"):
        stream_snapshot(store, PAYLOAD_FEED.stream(spark, folder))
    assert store.latest() == initial_version
    land_file(folder, f"{PAYLOAD}.jsonl/night.gz", intact)
    assert (
        stream_snapshot(store, PAYLOAD_FEED.stream(spark, folder))
        .read(READINGS)
        .count()
        == 500
    )


def test_corrupt_crawl_file_is_reported_as_malformed_under_its_kind(spark, tmp_path):
    albums = "".join(f'{{"id": {album_id}}}\n' for album_id in range(2000))
    truncated, num_complete_lines = truncate_gzip(gzip.compress(albums.encode()))
    land_file(tmp_path, "kind=album/night.gz", truncated)
    crawl = read_crawl(spark, str(tmp_path))
    assert get_latest_responses(crawl, "album").count() == num_complete_lines
    assert collect_sorted_rows(
        get_failed_responses(crawl), "kind", "reason", "body"
    ) == [("album", "malformed", f"damaged file file:{tmp_path}/kind=album/night.gz")]
    assert read_crawl_lines(spark, str(tmp_path)).count() == num_complete_lines + 1


def test_storage_errors_are_propagated(spark, tmp_path):
    land_file(tmp_path, "sound.gz", gzip_payloads(range(2)))
    # A mismatched filesystem checksum indicates a storage failure rather than corrupt input.
    land_file(tmp_path, ".sound.gz.crc", b"crc\0" + (512).to_bytes(4, "big") + bytes(4))
    with pytest.raises(Exception, match="ChecksumException"):
        parse_lines(spark, [str(tmp_path)], lambda lines: lines)


def test_invalid_utf8_lines_are_quarantined_as_valid_utf8(store, folder_of):
    folder = folder_of(recording_source=[(7, 1, "\ufffd")])
    line = make_payload_line(1, track="é")
    attach_folder(store, folder)
    truncated = line.encode().partition(b"\xa9")[0]
    land_file(
        folder, f"{PAYLOAD}.jsonl/night", line.encode("latin-1") + b"\n" + truncated
    )
    version = snapshot.take_snapshot(store, folder)
    assert version.read(READINGS).isEmpty()
    (quarantine_dir,) = version.folders(snapshot.BAD_PAYLOAD_LINES)
    expected = {line.replace("é", "\ufffd"), truncated.decode(errors="replace")}
    assert set(pq.read_table(quarantine_dir)["line"].to_pylist()) == expected


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_parse_fetch_time_converts_offsets_to_utc_and_rejects_invalid_values(
    spark, configure, zone
):
    configure({"spark.sql.session.timeZone": zone})
    expected = {
        "2024-03-10T02:30:00.000123": datetime(2024, 3, 10, 2, 30, 0, 123),
        "2024-03-10 02:30Z": datetime(2024, 3, 10, 2, 30),
        "2024-01-08 03:15:00 UTC": datetime(2024, 1, 8, 3, 15),
        "2024-01-08": datetime(2024, 1, 8),
        "2024-01-08T23:30:00.5-05:00": datetime(2024, 1, 9, 4, 30, 0, 500_000),
        "2024-01-08T00:00:00+0545": datetime(2024, 1, 7, 18, 15),
        "2024-01-08 00:00:00+01": datetime(2024, 1, 7, 23),
    }
    invalid_values = [
        "123456",
        "2024",
        "2024-01",
        "2023-02-29",
        "2024-01-08T00:00:00+99:00",
        "",
        None,
    ]
    expected |= dict.fromkeys(invalid_values)
    df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert dict(df.select("text", parse_fetch_time(col("text"))).collect()) == expected


def test_stream_partitions_readings_by_utc_date_and_rejects_numeric_timestamps(
    spark, store, folder_of
):
    folder = folder_of(recording_source=[(7, 1, "a")])
    attach_folder(store, folder)
    lines = [
        make_payload_line(1, "2023-12-01T23:30:00-05:00"),
        make_payload_line(2, 123456),
    ]
    land_lines(folder, PAYLOAD, lines)
    version = stream_snapshot(store, PAYLOAD_FEED.stream(spark, folder))
    assert version.partitions(READINGS) == ["2023-12-02"]
    assert collect_sorted_rows(version.read(snapshot.BAD_PAYLOAD_LINES), "reason") == [
        ("bad_member",)
    ]


def test_latest_crawl_response_accounts_for_utc_offsets(spark, tmp_path):
    def make_line(response_id: int, album_id: str, fetched_at: str) -> str:
        return to_json_line(
            "crawl_response",
            (response_id, 1, "album", "1", fetched_at, {"id": album_id}),
        )

    lines = make_line(1, "later", "2024-01-08T09:00:00-05:00"), make_line(
        2, "sooner", "2024-01-08T12:00:00Z"
    )
    land_file(tmp_path, "kind=album/night", "\n".join(lines).encode())
    latest_df = get_latest_responses(read_crawl(spark, str(tmp_path)), "album")
    assert collect_sorted_rows(latest_df, "body.id") == [("later",)]
