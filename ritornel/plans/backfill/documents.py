"""Denormalize songs into nested documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    expr,
    sort_array,
    struct,
)

from ritornel.catalog import Catalog
from ritornel.operators.joins import skew_join
from ritornel.operators.ranking import rank_in_groups
from ritornel.plans.reports.details import performer_names

PAGE_SIZE = 100


def song_documents(catalog: Catalog) -> DataFrame:
    """Return one document per song, nesting ``recordings`` (sorted by id) and their ``performers``.

    Missing recordings or performers become empty arrays. Each document is a single row and must
    fit in memory; use ``song_pages`` if a song may have too many recordings.
    """
    with_performers = catalog.recording.join(
        performer_names(catalog), "recording_id", "left"
    )
    recordings = with_performers.groupBy("song_id").agg(_nested_recordings())
    return catalog.song.join(recordings, "song_id", "left").select(
        "song_id", "title", coalesce("recordings", array()).alias("recordings")
    )


def song_pages(catalog: Catalog, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return ``song_documents`` in pages of up to ``page_size`` recordings, numbered from 1.

    No task holds more than one page of a song at a time. A song with no recordings gets one
    empty page.
    """
    if page_size < 1:
        raise ValueError("A page must hold at least one recording.")
    recordings = catalog.recording.select("song_id", "recording_id")
    pages = (
        rank_in_groups(recordings, ["song_id"], ["recording_id"], "place")
        .join(performer_names(catalog), "recording_id", "left")
        .groupBy(
            "song_id",
            expr(f"(place - 1) div {page_size} + 1 AS page_no"),
            expr(f"(group_size - 1) div {page_size} + 1 AS num_pages"),
        )
        .agg(_nested_recordings())
    )
    titles = catalog.song.select("song_id", "title")
    without_recordings = titles.join(
        recordings.select("song_id").distinct(), "song_id", "anti"
    )
    empty_pages = without_recordings.selectExpr("*", "1L", "1L", "array()")
    return skew_join(titles, pages, "song_id").union(empty_pages)


def render_documents(documents: DataFrame) -> DataFrame:
    """Add counts to documents or pages and format their recordings as text, e.g. ``7:A|B;9:``."""
    format_expr = (
        "concat(recording.recording_id, ':', array_join(recording.performers, '|'))"
    )
    return documents.selectExpr(
        "* EXCEPT (recordings)",
        "bigint(size(recordings)) AS num_recordings",
        "bigint(size(flatten(recordings.performers))) AS num_credits",
        f"array_join(transform(recordings, recording -> {format_expr}), ';') AS recordings",
    )


def _nested_recordings() -> Column:
    performers = coalesce("performer_names", array()).alias("performers")
    return sort_array(collect_list(struct("recording_id", performers))).alias(
        "recordings"
    )
