"""Tests for the fetch queue against hand-computed results."""

from ritornel import open_catalog
from ritornel.plans.fetching.jobs import FETCH_QUEUE, publish_fetch_queue
from ritornel.plans.fetching.work_lists import WorkLists
from tests.comparison import collect_sorted_rows
from tests.stopping import stopped_at_commit
from tests.tables import make_timestamp, make_response


def test_due_requests_are_queued_once_and_publish_is_atomic(spark, store, folder_of):
    playlist_names = {
        "done": "Classical",
        "new": "Neoclassical",
        "": "Classical",
        "other": "Jazz",
    }
    playlist_index = {
        "next": "o@50",
        "items": [{"uri": uri, "name": name} for uri, name in playlist_names.items()],
    }
    folder = folder_of(
        song=[(1, None, "Asked"), (2, None, "Failed")],
        recording=[(1, 1), (2, 2), (3, 2)],
        recording_source=[(1, 1, "a"), (2, 1, "a"), (2, 4, "a"), (3, 9, "a")],
        popularity_payload=[
            (1, 1, "a", make_timestamp(1), "{}"),
            *[(2, 1, "a", make_timestamp(2), None)] * 2,
        ],
        search_response=[
            (1, "track:Asked", make_timestamp(3), {"items": []}),
            (2, "track:Failed", make_timestamp(4)),
        ],
        crawl_response=[
            make_response(1, "playlist_index", "o@0", playlist_index),
            make_response(
                2, "playlist_page", "done@0", {"items": [{"track": {"id": "t"}}]}
            ),
            make_response(3, "playlist_page", "new@0", {"error": 1}),
        ],
    )
    catalog = open_catalog(spark, folder)
    publish_fetch_queue(store, WorkLists(catalog, folder))
    with stopped_at_commit():
        publish_fetch_queue(store, WorkLists(catalog, folder, "jazz"))
    assert collect_sorted_rows(store.latest().read(FETCH_QUEUE)) == [
        (1, "popularity", "a", 2, make_timestamp(2)),
        (2, "playlist_index", "o@50", 0, None),
        (2, "playlist_page", "new@0", 1, make_timestamp(40)),
        (2, "playlist_track", "t", 0, None),
        (2, "search", "track:Failed", 1, make_timestamp(4)),
        (4, "popularity", "a", 0, None),
    ]
