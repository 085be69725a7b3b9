"""Jobs that publish reports."""

from collections.abc import Sequence

from ritornel.catalog import Catalog
from ritornel.functions.dates import week_start
from ritornel.plans.reports import book, details
from ritornel.plans.reports.lookups import FOLLOWED_TITLES
from ritornel.sources.store import Replace, Store, Version

MEASURE_DETAILS = "measure_details"


def publish_report_book(
    store: Store, catalog: Catalog, titles: Sequence[str] = FOLLOWED_TITLES
) -> Version:
    """Overwrite the report book in ``store`` with one table per report, partitioned by measure."""
    version = store.latest()
    reports = book.build_report_book(catalog, titles)
    writes = {name: Replace(df, book.MEASURE_ID_COLUMN) for name, df in reports.items()}
    return version.publish("report_book", writes)


def publish_measure_details(store: Store, catalog: Catalog) -> Version:
    """Overwrite the denormalized readings table in ``store``, partitioned by day.

    Rebalancing by week keeps a recording's readings adjacent in the shuffle, so its strings
    compress to one copy per week instead of one per day, while each task still writes only a few
    daily partitions. The files are mostly text, which Zstandard compresses far better than Spark's
    default codec.
    """
    details_df = details.measure_details(catalog).withColumn(
        "week", week_start("pop_date")
    )
    by_week = details_df.hint("rebalance", "week").drop("week")
    overwrite = Replace(
        by_week, "pop_date", rebalance=False, options={"compression": "zstd"}
    )
    return store.latest().publish("measure_details", {MEASURE_DETAILS: overwrite})
