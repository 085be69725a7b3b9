"""The four streaming services, named for what they offer, and the five measures they report."""

from typing import NamedTuple

CHART_SERVICE = 1
PLAYLIST_SERVICE = 2
TAG_SERVICE = 3
LIST_SERVICE = 4

# Default names, used only when the catalog has no row for the service yet.
SERVICE_NAMES = {
    CHART_SERVICE: "charts",
    PLAYLIST_SERVICE: "playlists",
    TAG_SERVICE: "tags",
    LIST_SERVICE: "lists",
}


class Measure(NamedTuple):
    """A popularity metric. Higher is more popular; different measures are not comparable."""

    type_id: int
    type_name: str
    source_id: int
    payload_path: tuple[str, ...]


CHART_RANK = Measure(1, "chart_rank", CHART_SERVICE, ("rank",))
PLAYLIST_POPULARITY = Measure(
    2, "playlist_popularity", PLAYLIST_SERVICE, ("popularity",)
)
TAG_PLAYCOUNT = Measure(3, "tag_playcount", TAG_SERVICE, ("track", "playcount"))
TAG_LISTENERS = Measure(4, "tag_listeners", TAG_SERVICE, ("track", "listeners"))
LIST_POPULARITY = Measure(5, "list_popularity", LIST_SERVICE, ("popularity",))

MEASURES = (
    CHART_RANK,
    PLAYLIST_POPULARITY,
    TAG_PLAYCOUNT,
    TAG_LISTENERS,
    LIST_POPULARITY,
)
MEASURE_IDS = tuple(measure.type_id for measure in MEASURES)
