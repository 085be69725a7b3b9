"""The four work lists of pending requests, and the fetch queue that combines them."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ritornel.catalog import Catalog
from ritornel.functions.json_bodies import is_valid_body
from ritornel.operators.frames import union_all
from ritornel.plans.backfill.composers import search_work_list
from ritornel.plans.ingest.listings import find_playlists, missing_requests
from ritornel.plans.snapshot.readings import fetch_work_list, linked_tracks
from ritornel.services import PLAYLIST_SERVICE
from ritornel.sources.crawl import read_crawl, source_id_for_kind
from ritornel.sources.payloads import PAYLOAD_FEED, read_popularity_payloads
from ritornel.sources.searches import SEARCH_FEED

DEFAULT_GENRE = "classical"
REQUEST_COLUMNS = ["source_id", "kind", "request_key"]

_POPULARITY_REQUEST_EXPRS = ("source_id", "'popularity'", "source_song_id")
_SEARCH_REQUEST_EXPRS = (f"{PLAYLIST_SERVICE}L", "'search'", "query")


@dataclass(frozen=True)
class WorkLists:
    """Pending requests for a catalog version, given the responses in a landing directory."""

    catalog: Catalog
    landing: str
    genre: str = DEFAULT_GENRE

    def popularity(self) -> DataFrame:
        """Return each service's linked tracks, stalest first."""
        payloads = read_popularity_payloads(self._payloads)
        return fetch_work_list(self.catalog.recording_source, payloads)

    def crawl(self) -> DataFrame:
        """Return the referenced albums, tracks and pages that have no valid response."""
        return missing_requests(self._responses)

    def searches(self) -> DataFrame:
        """Return the search queries for missing composers, each with an ``answered`` flag."""
        return search_work_list(self.catalog, self._searches)

    def playlists(self) -> DataFrame:
        """Return the playlists whose name contains the genre."""
        return find_playlists(self._responses, self.genre)

    def queue(self) -> DataFrame:
        """Return the distinct requests of all four lists, with attempt count and last attempt time.

        Requests are never dropped for repeated failures; retry backoff is left to the fetcher.
        """
        attempts_by_request = self._attempts().distinct().groupBy(*REQUEST_COLUMNS)
        history = attempts_by_request.agg(
            count("*").alias("num_attempts"),
            F.max("fetched_at").alias("last_attempt_at"),
        )
        return (
            self._requests()
            .distinct()
            .join(history, REQUEST_COLUMNS, "left")
            .fillna(0, "num_attempts")
        )

    def _requests(self) -> DataFrame:
        pages = self._responses.filter(
            (col("kind") == "playlist_page") & is_valid_body(col("body"))
        )
        missing_first_pages = (
            self.playlists()
            .filter("uri != ''")
            .selectExpr("'playlist_page' AS kind", "concat(uri, '@0') AS request_key")
            .distinct()
            .join(pages.select("request_key").distinct(), "request_key", "anti")
        )
        request_dfs = (
            linked_tracks(self.catalog.recording_source).selectExpr(
                *_POPULARITY_REQUEST_EXPRS
            ),
            self.searches().filter("NOT answered").selectExpr(*_SEARCH_REQUEST_EXPRS),
            _crawl_requests(union_all([self.crawl(), missing_first_pages])),
        )
        return union_all(df.toDF(*REQUEST_COLUMNS) for df in request_dfs)

    def _attempts(self) -> DataFrame:
        attempt_dfs = (
            self._payloads.selectExpr(
                *_POPULARITY_REQUEST_EXPRS, "payload_id", "fetched_at"
            ),
            self._searches.selectExpr(
                *_SEARCH_REQUEST_EXPRS, "search_id", "fetched_at"
            ),
            _crawl_requests(self._responses, "response_id", "fetched_at"),
        )
        return union_all(
            df.toDF(*REQUEST_COLUMNS, "fetch_id", "fetched_at") for df in attempt_dfs
        )

    @cached_property
    def _responses(self) -> DataFrame:
        return read_crawl(self.catalog.spark, self.landing)

    @cached_property
    def _payloads(self) -> DataFrame:
        return PAYLOAD_FEED.read_responses(self.catalog.spark, self.landing)

    @cached_property
    def _searches(self) -> DataFrame:
        return SEARCH_FEED.read_responses(self.catalog.spark, self.landing)


WORK_LISTS: dict[str, Callable[[WorkLists], DataFrame]] = {
    "popularity": WorkLists.popularity,
    "crawl": WorkLists.crawl,
    "searches": WorkLists.searches,
    "playlists": WorkLists.playlists,
}


def _crawl_requests(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        source_id_for_kind(col("kind")), "kind", "request_key", *extra_columns
    )
