"""SQL views and table functions that expose the catalog and its reports to analysts.

After ``register_reports``, each report is available as a table function::

    SELECT * FROM top_composers(minimum => 2, num_entries => 25)
    SELECT * FROM song_history('Frostbell Carol')

The functions only filter and rank views of the same plans that the Python reports use. Spark
inlines their arguments, so measure filters are pushed down to the scan and limits are applied
before the shuffle.
"""

from ritornel.catalog import Catalog
from ritornel.functions.text import fold_sql
from ritornel.operators.series import summarize_series
from ritornel.plans.reports import changes, charts, leaderboards
from ritornel.plans.reports.details import measure_labels, recording_songs
from ritornel.schemas import CATALOG_TABLES

_BITMAP_WORDS = 1 << 16


def _leaderboard_sql(entity: str, count_alias: str) -> str:
    return f"""
        SELECT source_rank, pop_measure_type_id, entity_name AS {entity}_name, avg_popularity,
            num_counted AS {count_alias}
        FROM (
            SELECT *, row_number() OVER (
                PARTITION BY pop_measure_type_id ORDER BY avg_popularity DESC NULLS LAST, entity_id
            ) AS source_rank
            FROM {entity}_popularity
            WHERE num_counted > minimum
        )
        WHERE source_rank <= num_entries
        ORDER BY pop_measure_type_id, source_rank"""


def _popularity_change_sql(entity: str) -> str:
    return f"""
        SELECT pop_measure_type, entity_id AS {entity}_id, entity_name AS {entity}_name,
            min_date, max_date, avg_change, num_recordings
        FROM {entity}_changes
        WHERE pop_measure_type = measure_id
        ORDER BY avg_change DESC NULLS LAST, entity_id"""


def _song_history_sql() -> str:
    """Build the song history query, prefiltering readings with a bitmap of recording id hashes.

    A SQL function cannot check up front whether a title's recordings are small enough to broadcast.
    The bitmap always is, and it filters out nearly all unrelated readings before the shuffle.
    """
    word_index = f"pmod(xxhash64(recording_id), {_BITMAP_WORDS})"
    bit_mask = "shiftleft(1L, hash(recording_id) & 63)"
    return f"""
        WITH wanted AS (
            SELECT recording_id AS wanted_id, title, {word_index} AS word, {bit_mask} AS bit
            FROM recording_songs
            WHERE {fold_sql("title")} = {fold_sql("wanted_title")}
        ), sifted AS (
            SELECT /*+ BROADCAST(bitmap) */ *
            FROM popularity_measure
            SEMI JOIN (SELECT word, bit_or(bit) AS bits FROM wanted GROUP BY word) bitmap
                ON word = {word_index} AND bits & {bit_mask} != 0
        )
        SELECT pop_measure_type_id, title, value AS popularity_value, service_name AS source, date
        FROM sifted
        JOIN wanted ON recording_id = wanted_id
        JOIN measure_labels USING (pop_measure_type_id)
        ORDER BY pop_measure_type_id, date"""


def _function_definitions() -> dict[str, str]:
    limit_params = "minimum BIGINT DEFAULT 1, num_entries INT DEFAULT 10"
    return {
        "top_recordings()": "SELECT * FROM top_chart",
        "bottom_recordings()": "SELECT * FROM bottom_chart",
        f"top_composers({limit_params})": _leaderboard_sql("composer", "num_songs"),
        f"top_performers({limit_params})": _leaderboard_sql(
            "performer", "num_recordings"
        ),
        "song_history(wanted_title STRING)": _song_history_sql(),
        "composer_popularity_change(measure_id BIGINT)": _popularity_change_sql(
            "composer"
        ),
        "performer_popularity_change(measure_id BIGINT)": _popularity_change_sql(
            "performer"
        ),
    }


def register_reports(catalog: Catalog) -> None:
    """Create or replace temporary views for the nine tables and functions for the seven reports."""
    series = summarize_series(catalog.popularity_measure)
    song_totals = leaderboards.song_totals(catalog, series)
    views = {
        **{name: catalog.table(name) for name in CATALOG_TABLES},
        "top_chart": charts.top_recordings(catalog),
        "bottom_chart": charts.bottom_recordings(catalog),
        "composer_popularity": leaderboards.composer_popularity(catalog, song_totals),
        "performer_popularity": leaderboards.performer_popularity(catalog, series),
        "recording_songs": recording_songs(catalog),
        "measure_labels": measure_labels(catalog),
        "composer_changes": changes.entity_changes(catalog, ["composer"], series),
        "performer_changes": changes.entity_changes(catalog, ["performer"], series),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    for signature, body in _function_definitions().items():
        catalog.spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS TABLE RETURN {body}"
        )
