"""Read landed track search responses from a parsed table or from raw JSON Lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, isnull, lit, max_by, struct, when

from ritornel.functions.json_bodies import BAD_FIELD, ERROR_BODY, parse_body
from ritornel.schemas import SEARCH_RESPONSE
from ritornel.sources.crawl import with_failure_reason
from ritornel.sources.landing import ERROR_COLUMN, ERROR_TYPE, Feed

_RESPONSE_BODY_SCHEMA = (
    f"tracks {SEARCH_RESPONSE.schema['tracks'].dataType.simpleString()}"
)


def decode_answers(searches: DataFrame) -> DataFrame:
    """Parse each raw response ``body`` into ``tracks``, or set a failure ``reason``."""
    tracks = parse_body(col("body"), _RESPONSE_BODY_SCHEMA)["tracks"]
    return (
        with_failure_reason(searches)
        .withColumn("tracks", when(isnull("reason"), tracks))
        .withColumn(
            "reason", when(isnull("tracks"), coalesce("reason", lit(BAD_FIELD)))
        )
    )


SEARCH_FEED = Feed(SEARCH_RESPONSE, decode_answers)


def get_rejected_searches(landed_df: DataFrame) -> DataFrame:
    """Return deduplicated failed searches and all malformed lines, with ``reason`` and ``line``.

    Malformed lines have no ``search_id``. The raw text is unavailable for pre-parsed responses.
    """
    search_cols = ["search_id", "query", "fetched_at"]
    error = (
        col(ERROR_COLUMN)
        if ERROR_COLUMN in landed_df.columns
        else lit(None).cast(ERROR_TYPE)
    )
    invalid = landed_df.filter("tracks IS NULL").select(
        *search_cols, error.alias(ERROR_COLUMN)
    )
    failed = (
        invalid.dropna(subset="search_id")
        .groupBy(*search_cols)
        .agg(F.min(ERROR_COLUMN))
    )
    rejected = (
        invalid.filter("search_id IS NULL")
        .union(failed)
        .select(*search_cols, f"{ERROR_COLUMN}.*")
    )
    return rejected.fillna({"reason": ERROR_BODY})


def get_successful_searches(searches: DataFrame) -> DataFrame:
    """Return successful searches, including those with no results."""
    return searches.filter(col("tracks").isNotNull())


def extract_top_hit() -> Column:
    """Extract the top hit's ``source_song_id`` and first ``artist_name``, each null if missing."""
    top_hit = get("tracks.items", 0)
    return struct(
        top_hit["id"].alias("source_song_id"),
        get(top_hit["artists"], 0)["name"].alias("artist_name"),
    )


def get_top_search_hits(searches: DataFrame) -> DataFrame:
    """Return the top hit from the latest successful response to each query.

    Queries whose top hit has no ``source_song_id`` or first ``artist_name`` are dropped, with no
    fallback to lower-ranked hits or older responses.
    """
    return (
        get_successful_searches(searches)
        .select("query", extract_top_hit().alias("hit"), "fetched_at", "search_id")
        .groupBy("query")
        .agg(max_by("hit", struct("fetched_at", "search_id")).alias("hit"))
        .select("query", "hit.*")
        .dropna()
    )
