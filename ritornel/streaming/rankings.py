"""Maintain the daily charts and the composer leaderboard against a static catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last

from ritornel.catalog import Catalog
from ritornel.functions.numbers import rounded_mean
from ritornel.operators.joins import skew_join
from ritornel.operators.ranking import top_k
from ritornel.operators.series import summarize_series
from ritornel.plans.reports import charts, leaderboards
from ritornel.schemas import MEASURE_DAY_KEY
from ritornel.sources.scratch import materialize, materialize_with_count
from ritornel.sources.store import Append, Replace, Store, Version
from ritornel.streaming.runner import run_stream
from ritornel.streaming.running import RunningAggregateTable

DAILY_CHARTS = "daily_charts"
COMPOSER_LEADERBOARD = "composer_leaderboard"
SONGS_READ = "songs_read"
COMPOSER_TOTALS = "composer_totals"

_MEASURE_COLUMN = leaderboards.MEASURE_ID_COLUMN
_SONG_MEASURE_KEY = ["song_id", _MEASURE_COLUMN]


def stream_daily_charts(
    store: Store,
    readings: DataFrame,
    catalog: Catalog,
    limit: int = 10,
    interval: str | None = None,
) -> Version:
    """Maintain the top chart per measure and day, ranking late readings under their event date.

    The overall top entries are always among the stored entries and the batch's top entries, so
    only those are re-ranked.
    """
    eligible = materialize(charts.eligible_recordings(catalog))

    def get_top_entries(df: DataFrame) -> DataFrame:
        return top_k(
            df, MEASURE_DAY_KEY, charts.top_chart_order(), limit, charts.RANK_COLUMN
        )

    def apply_batch(version: Version, batch: DataFrame) -> Version:
        candidates = charts.chart_candidates(catalog, batch, eligible)
        entries, num_entries = materialize_with_count(get_top_entries(candidates))
        enriched = charts.enrich_entries(
            catalog, entries.drop(charts.RANK_COLUMN), num_entries
        )
        merged = get_top_entries(version.union_stored(DAILY_CHARTS, enriched))
        return version.publish(DAILY_CHARTS, {DAILY_CHARTS: Replace(merged)})

    return run_stream(store, DAILY_CHARTS, readings, apply_batch, interval)


def _aggregate_by_composer(parts: DataFrame) -> DataFrame:
    return (
        parts.groupBy("composer_id", "composer_name", _MEASURE_COLUMN)
        .agg(*leaderboards.rollup_aggs(), F.sum("num_songs").alias("num_songs"))
        .withColumn("avg_popularity", rounded_mean(col("total"), col("num_values")))
    )


TOTALS_TABLE = RunningAggregateTable(COMPOSER_TOTALS, _aggregate_by_composer)


def stream_composer_leaderboard(
    store: Store,
    readings: DataFrame,
    catalog: Catalog,
    minimum: int = 1,
    limit: int = 10,
    interval: str | None = None,
) -> Version:
    """Maintain the all-time composer leaderboard.

    Totals are stored for every composer, since any of them may rank later. Previously seen songs
    are tracked to avoid double counting. Each batch writes its totals, its new songs and the
    updated leaderboard.
    """

    def apply_batch(version: Version, batch: DataFrame) -> Version:
        totals = leaderboards.song_totals(catalog, summarize_series(batch))
        songs = catalog.song.select("song_id", "composer_id")
        with_composers = skew_join(
            totals.join(songs, "song_id"), catalog.composer, "composer_id"
        )
        flagged_totals = materialize(_mark_new_songs(version, with_composers))
        upsert = TOTALS_TABLE.upsert(version, flagged_totals)
        qualified = upsert.rows.filter(col("num_songs") > minimum)
        order = [desc_nulls_last("avg_popularity"), "composer_id"]
        leaderboard = top_k(
            qualified, [_MEASURE_COLUMN], order, limit, "source_rank"
        ).select(
            _MEASURE_COLUMN,
            "source_rank",
            "composer_id",
            "composer_name",
            "avg_popularity",
            "num_songs",
        )
        writes = {
            **upsert.writes,
            SONGS_READ: Append(
                flagged_totals.filter("num_songs = 1").select(*_SONG_MEASURE_KEY)
            ),
            COMPOSER_LEADERBOARD: Replace(leaderboard),
        }
        return version.publish(COMPOSER_LEADERBOARD, writes, **upsert.notes)

    return run_stream(store, COMPOSER_LEADERBOARD, readings, apply_batch, interval)


def _mark_new_songs(version: Version, totals: DataFrame) -> DataFrame:
    """Add ``num_songs``: 1 if the song has no prior reading for the measure, otherwise 0."""
    if SONGS_READ not in version.tables:
        return totals.selectExpr("*", "1L AS num_songs")
    seen_songs = version.read(SONGS_READ).selectExpr(
        *_SONG_MEASURE_KEY, "0L AS num_songs"
    )
    return totals.join(seen_songs, _SONG_MEASURE_KEY, "left").fillna({"num_songs": 1})
