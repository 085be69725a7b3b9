"""Daily charts: readings ranked by value within each measure and day.

Charts rank readings, not recordings, so a recording with two readings in a day can appear twice.
A reading is eligible only if its song, composer, measure, service and at least one of its
performers exist.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_first,
    broadcast,
    col,
    desc_nulls_last,
)

from ritornel.catalog import Catalog
from ritornel.functions.text import fold
from ritornel.operators.joins import skew_join
from ritornel.operators.ranking import Order, rank_in_groups, top_k
from ritornel.plans.reports.details import (
    attributed_recordings,
    measure_labels,
    named_credits,
    performer_list,
)
from ritornel.schemas import MEASURE_DAY_KEY
from ritornel.sources.scratch import materialize

RANK_COLUMN = "service_rank_noties"
CHART_COLUMNS = [
    "title",
    "composer_name",
    "performers",
    "recorded_date",
    "pop_date",
    "service_name",
    RANK_COLUMN,
    "measure_type",
    "value",
]
ENTRY_COLUMNS = ["popularity_measure_id", *MEASURE_DAY_KEY, "recording_id", "value"]

# Maximum number of chart entries per measure to broadcast when looking up names.
MAX_BROADCAST_ENTRIES = 5_000


def top_chart_order(*tie_breakers: str) -> Order:
    """Return the descending sort order, nulls last. Remaining ties go to the older reading."""
    return [desc_nulls_last("value"), *tie_breakers, "popularity_measure_id"]


def bottom_chart_order() -> Order:
    """Return the ascending sort order, nulls first. Ties go to the older reading."""
    return [asc_nulls_first("value"), "popularity_measure_id"]


def latest_measure_date(readings: DataFrame) -> DataFrame:
    """Return a single row with the ``latest_date`` across all measures."""
    return readings.agg(F.max("pop_date").alias("latest_date"))


def latest_day_measures(readings: DataFrame) -> DataFrame:
    """Return the latest day's readings. Measures with no readings that day are omitted.

    Either predicate alone gives the same result. One prunes a store's date partitions, and the
    other prunes row groups in unpartitioned files.
    """
    midnight = latest_measure_date(readings).select(
        col("latest_date").cast("timestamp_ntz")
    )
    start = midnight.scalar()
    return readings.filter(
        (col("pop_date") == start.cast("date")) & (col("date") >= start)
    )


def eligible_recordings(catalog: Catalog) -> DataFrame:
    """Return the ids of recordings whose song, composer and at least one performer exist."""
    with_performer = named_credits(catalog).select("recording_id").distinct()
    with_composer = attributed_recordings(catalog).select("recording_id")
    return with_composer.join(with_performer, "recording_id", "semi")


def chart_candidates(
    catalog: Catalog, readings: DataFrame, eligible_ids: DataFrame
) -> DataFrame:
    """Return dated readings for eligible recordings and known measures, without text columns.

    Materialize ``eligible_ids`` first when processing many days. Spark then knows its size before
    shuffling the readings, and skips the shuffle if it is small.
    """
    measures = measure_labels(catalog)
    dated_readings = readings.dropna(subset="date").join(
        measures, "pop_measure_type_id", "semi"
    )
    return skew_join(dated_readings, eligible_ids, "recording_id", "semi").select(
        *ENTRY_COLUMNS
    )


def enrich_entries(
    catalog: Catalog, entries: DataFrame, max_per_measure: int
) -> DataFrame:
    """Add titles and names to chart entries, given at most ``max_per_measure`` per measure.

    The entries are broadcast in the catalog joins if that bound is within the broadcast threshold.
    """
    maybe_broadcast = (
        broadcast if max_per_measure <= MAX_BROADCAST_ENTRIES else lambda df: df
    )
    enriched = maybe_broadcast(entries).join(catalog.recording, "recording_id")
    enriched = maybe_broadcast(enriched).join(catalog.song, "song_id")
    enriched = maybe_broadcast(enriched).join(catalog.composer, "composer_id")
    return (
        maybe_broadcast(enriched)
        .join(catalog.recording_performer, "recording_id")
        .join(catalog.performer, "performer_id")
        .groupBy(*entries.columns, "title", "composer_name", "recorded_date")
        .agg(array_join(performer_list(), ", ").alias("performers"))
        .join(measure_labels(catalog), "pop_measure_type_id")
    )


def latest_candidates(catalog: Catalog) -> DataFrame:
    """Return the readings eligible for the latest day's charts."""
    readings = latest_day_measures(catalog.recent_readings())
    return chart_candidates(catalog, readings, eligible_recordings(catalog))


def latest_chart(
    catalog: Catalog, order: Order, limit: int, candidates: DataFrame | None = None
) -> DataFrame:
    """Return the first ``limit`` latest candidates per measure, sorted by service name and rank."""
    candidates = latest_candidates(catalog) if candidates is None else candidates
    entries = top_k(candidates, ["pop_measure_type_id"], order, limit, RANK_COLUMN)
    enriched = enrich_entries(catalog, entries, limit)
    return enriched.orderBy(fold("service_name"), RANK_COLUMN, "pop_measure_type_id")


def top_recordings(catalog: Catalog, limit: int = 10) -> DataFrame:
    """Return the most popular recordings per measure on the latest day."""
    return latest_chart(catalog, top_chart_order(), limit).select(*CHART_COLUMNS)


def bottom_recordings(catalog: Catalog, limit: int = 10) -> DataFrame:
    """Return the least popular recordings per measure on the latest day."""
    return latest_chart(catalog, bottom_chart_order(), limit).select(*CHART_COLUMNS)


def daily_rank(catalog: Catalog) -> DataFrame:
    """Rank each reading within its daily chart, from both the top and the bottom.

    Ties go to the older reading in both directions. The bottom order is therefore the top order
    reversed, with each run of ties reversed again, so only one sort is needed.
    """
    eligible_ids = materialize(eligible_recordings(catalog))
    candidates = chart_candidates(catalog, catalog.popularity_measure, eligible_ids)
    ranked = rank_in_groups(
        candidates, MEASURE_DAY_KEY, top_chart_order(), "top_rank"
    ).selectExpr("*", "value IS NULL AS unknown", "coalesce(value, 0) AS level")
    tie_key = [*MEASURE_DAY_KEY, "unknown", "level"]
    tie_ranges = (
        ranked.groupBy(*tie_key)
        .agg(F.min("top_rank").alias("run_start"), F.max("top_rank").alias("run_end"))
        .filter("run_start < run_end")
    )
    tie_reversed_rank = "coalesce(run_start + run_end - top_rank, top_rank)"
    return skew_join(ranked, tie_ranges, tie_key, "left").selectExpr(
        *ENTRY_COLUMNS,
        "top_rank",
        f"group_size + 1 - {tie_reversed_rank} AS bottom_rank",
    )
