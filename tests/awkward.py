"""Generators for small test tables in which nearly every row is an edge case.

All names, IDs and response bodies are synthetic, and the malformed values are intentional.
"""

import json
import unicodedata
from datetime import date, datetime, timedelta
from random import Random

from tests.tables import LOOKUP_TABLES, make_timestamp, make_response

LARGE_ID_OFFSET = 2**40

NAMES = [
    "Ondrévan Tařmolek",
    unicodedata.normalize("NFD", "ONDRÉVAN TAŘMOLEK"),
    "Ondrevan Tarmolek ",
    "Ondrevan Tarmolak",
    "Choir and Band",
    "Choir",
    "Band/Choir, Winds",
    "Жанна Йорк",
    "жанна йорк",
    "ガラス 𝄞 Quartet",
    "ガラス 𝄢 Quartet",
    "d'Arno",
    "",
]
TITLES = [
    "Frostbell Carol",
    "FROSTBELL CAROL",
    "Élégie de Mirevaux",
    'Wintermere: No. 4. "The Snow Listens"',
    'Wintermere No. 4 - "The Snow Listens" (Live)',
    "Interlude",
    "interlude",
    " Interlude",
    "x" * 251,
    "!!!",
    "",
    None,
]
RELEASE_DATES = [
    "1987-05-21",
    "1987-05-21T00:00:00",
    "1987-02-30",
    "0000-01-01",
    "0950-03-04",
    None,
]
INVALID_BODIES = [
    None,
    "",
    "  ",
    "<html>Bad gateway</html>",
    '{"id": 1, "name": "cut sh',
    '{"rank": 1, "popularity": 1} and more',
    '{"rank": 1, "popularity": 1}]',
    '[{"rank": 1}]',
    "null",
    '{"error": 0}',
    '{"error": {"code": 4}, "id": 1, "rank": 1, "popularity": 1}',
]
TRACK_IDS = ["1", "2", "3", "4", "a", "A", "a ", ""]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for all tables, deterministically for a given seed."""
    rng = Random(seed)
    tables = _generate_catalog(rng)
    return {
        **tables,
        "popularity_measure": _generate_readings(rng),
        "popularity_payload": _simulate_redelivery(rng, _payloads(rng)),
        "crawl_response": _simulate_redelivery(rng, _generate_crawl(rng)),
        "search_response": _simulate_redelivery(rng, _searches(rng, tables)),
    }


def _simulate_redelivery(rng: Random, rows: list[tuple]) -> list[tuple]:
    with_duplicates = rows + rng.choices(rows, k=len(rows) // 5)
    return rng.sample(with_duplicates, len(with_duplicates))


def _generate_catalog(rng: Random) -> dict[str, list[tuple]]:
    """Generate the catalog tables, including a few orphaned values for every foreign key."""
    choice, randrange = rng.choice, rng.randrange
    dates = [
        None,
        date(1987, 5, 21),
        date(1987, 1, 1),
        date(1999, 12, 3),
        date(2020, 2, 29),
    ]
    titles = [*TITLES, *TITLES, *(f"Study {i}" for i in range(16))]
    source_links = [
        (
            LARGE_ID_OFFSET + randrange(62),
            choice([1, 2, 3, 4, 9]),
            choice([*TRACK_IDS, *map(str, range(5, 20))]),
        )
        for _ in range(110)
    ]
    return {
        "music_service": LOOKUP_TABLES["music_service"],
        "pop_measure_type": [
            *LOOKUP_TABLES["pop_measure_type"],
            (6, "unsourced", None),
        ],
        "composer": [(LARGE_ID_OFFSET + i, choice(NAMES)) for i in range(12)],
        "performer": [(i - 3, name) for i, name in enumerate(NAMES * 2)],
        "song": [
            (
                i - 7,
                choice(
                    [
                        None,
                        LARGE_ID_OFFSET + randrange(14),
                        LARGE_ID_OFFSET + randrange(4),
                    ]
                ),
                title,
            )
            for i, title in enumerate(titles)
        ],
        "recording": [
            (
                LARGE_ID_OFFSET + i,
                choice([-7, randrange(-7, 35), randrange(-7, 35)]),
                choice(dates),
            )
            for i in range(60)
        ],
        "recording_performer": sorted(
            {
                (
                    LARGE_ID_OFFSET + randrange(62),
                    choice([randrange(-3, 2), randrange(-3, 25)]),
                )
                for _ in range(120)
            }
        ),
        "recording_source": source_links + source_links[:10],
    }


def _generate_readings(rng: Random) -> list[tuple]:
    values = [None, 0, 0, -5, 7, 7, 12, 20, 21, 40, 100, 3_000_000_000]
    return [
        (
            LARGE_ID_OFFSET + reading_id,
            rng.choice([1, 1, 1, 2, 2, 3, 4, 5, 6, 9]),
            (
                make_timestamp(rng.randrange(12, 34), rng.choice([0, 1439.99]))
                if reading_id % 40
                else None
            ),
            rng.choice(values),
            LARGE_ID_OFFSET + rng.choice([0, rng.randrange(8), rng.randrange(64)]),
        )
        for reading_id in rng.sample(range(9000), 3000)
    ]


def _payloads(rng: Random) -> list[tuple]:
    metric_values = [
        3,
        3,
        "12",
        "12",
        -1,
        None,
        "n/a",
        1.5,
        True,
        2**63 - 1,
        2**63,
        [4],
    ]

    def make_fields(*names: str) -> dict:
        return {
            name: rng.choice(metric_values) for name in names if rng.random() < 0.93
        }

    def make_body() -> str | None:
        if rng.random() < 0.3:
            return rng.choice(INVALID_BODIES)
        track = make_fields("playcount", "listeners") if rng.random() < 0.9 else "gone"
        response = {**make_fields("rank", "popularity"), "track": track, "error": None}
        return json.dumps(response, indent=1)

    # Cover midnight and an hour that daylight saving time skips in some time zones.
    start_times = [datetime(2024, 3, 8, 23, 45), datetime(2024, 3, 10, 1, 45)]
    return [
        (
            payload_id,
            rng.choice([1, 2, 3, 3, 4, 9]),
            rng.choice(TRACK_IDS),
            rng.choice(start_times) + timedelta(minutes=rng.randrange(0, 40, 5)),
            make_body(),
        )
        for payload_id in range(400)
    ]


def _generate_crawl(rng: Random) -> list[tuple]:
    choice = rng.choice

    def make_list(factory) -> list | None:
        entries = [
            factory() if rng.random() < 0.9 else None for _ in range(rng.randrange(6))
        ]
        return entries if rng.random() < 0.9 else None

    def make_artist() -> dict:
        return {"name": choice([*NAMES, "Newcomer", "NEWCÖMER", "Solo/", None])}

    def make_ids() -> dict:
        return {"data": make_list(lambda: {"id": choice([None, *range(12)])})}

    def make_track(track_id: object, album: dict) -> dict:
        return {
            "id": track_id,
            "name": choice(TITLES),
            "artists": make_list(make_artist),
            "album": album,
        }

    def make_album_with_precision() -> dict:
        precision, length = choice(
            [("year", 4), ("year", 10), ("month", 7), ("day", 19), (None, 10)]
        )
        release_date = choice(RELEASE_DATES)
        return {
            "release_date": release_date and release_date[:length],
            "release_date_precision": precision,
        }

    def make_tagged_track() -> dict:
        mbid = choice([*TRACK_IDS, "new", None])
        return {
            "name": choice(TITLES),
            "mbid": mbid,
            "artist": choice([make_artist(), make_artist(), None]),
        }

    def make_playlist() -> dict:
        names = ["NeoCLASSICAL", "classical", "clássical", "Jazz", None]
        return {"uri": choice(["u1", "u2", None]), "name": choice(names)}

    def make_playlist_item() -> dict:
        return {"track": {"id": str(choice(range(12)))}}

    body_factories = {
        "chart": lambda key: {"tracks": make_ids(), "albums": make_ids()},
        "album": lambda key: {"id": key, "tracks": make_ids()},
        "chart_track": lambda key: {
            "id": choice([key] * 6 + [None, 99]),
            "title": choice(TITLES),
            "release_date": choice(RELEASE_DATES),
            "artist": make_artist(),
        },
        "playlist_index": lambda key: {
            "offset": choice([None, 50]),
            "items": make_list(make_playlist),
        },
        "playlist_page": lambda key: {"items": make_list(make_playlist_item)},
        "playlist_track": lambda key: make_track(
            choice([str(key)] * 6 + [None]), make_album_with_precision()
        ),
        "tag_page": lambda key: {
            "tracks": {"@attr": {"page": "1"}, "track": make_list(make_tagged_track)}
        },
        "list_track": lambda key: make_track(
            choice([1, 2, 77, None]), {"release_date": choice(RELEASE_DATES)}
        ),
        "radio": lambda key: {"id": key},
    }
    requests = [
        (kind, key)
        for kind in body_factories
        for key in range(10)
        for _ in range(choice([1, 2, 3]))
    ]
    return [
        make_response(
            response_id,
            kind,
            key,
            (
                body_factories[kind](key)
                if rng.random() < 0.75
                else choice(INVALID_BODIES)
            ),
            minute=choice([0, 0, 3000]),
        )
        for response_id, (kind, key) in enumerate(requests)
    ]


def _searches(rng: Random, tables: dict[str, list[tuple]]) -> list[tuple]:
    names_by_id = dict(tables["performer"])
    titles_by_id = {song_id: title for song_id, _, title in tables["song"]}
    queries = []
    for recording_id, song_id, _ in tables["recording"]:
        credits = (
            credit
            for credit in tables["recording_performer"]
            if credit[0] == recording_id
        )
        performers = sorted(
            names_by_id[performer_id]
            for _, performer_id in credits
            if performer_id in names_by_id
        )
        artist_filter = f" artist:{' '.join(performers)}" if performers else ""
        queries.append(f"track:{titles_by_id.get(song_id)}{artist_filter}")

    def make_search_results() -> dict | None:
        track_id = rng.choice("ab")
        name = rng.choice([*NAMES[:2], "Nova"])
        hit = {"id": track_id, "artists": [{"name": name}]}
        malformed_hits = [
            None,
            {**hit, "id": None},
            {**hit, "artists": []},
            {**hit, "artists": [None]},
        ]
        items = rng.choice([[hit]] * 6 + [[], None, [rng.choice(malformed_hits), hit]])
        return {"items": items} if rng.random() < 0.85 else None

    return [
        (
            search_id,
            query,
            make_timestamp(40, rng.choice([0, 5])),
            make_search_results(),
        )
        for search_id, query in enumerate(queries * 2)
    ]
