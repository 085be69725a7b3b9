"""Streaming version of the popularity snapshot job."""

from pyspark.sql import DataFrame

from ritornel.plans.snapshot.jobs import apply_payloads
from ritornel.sources.catalog_store import write_catalog
from ritornel.sources.store import Store, Version
from ritornel.streaming.runner import run_stream


def stream_snapshot(
    store: Store, payloads: DataFrame, interval: str | None = None
) -> Version:
    """Append readings from a payload stream to the store's catalog, dated by fetch day.

    Invalid payloads and any malformed input lines are quarantined in the same version.
    """

    def process_batch(version: Version, batch_df: DataFrame) -> Version:
        return write_catalog(
            version, "stream_snapshot", *apply_payloads(version, batch_df)
        )

    return run_stream(store, "snapshot", payloads, process_batch, interval)
