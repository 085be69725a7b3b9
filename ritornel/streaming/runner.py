"""Apply streaming micro-batches to a store with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame

from ritornel.operators.frames import constant_rows
from ritornel.plans.compaction.jobs import compact_fragmented_partitions
from ritornel.sources.scratch import scratch_scope
from ritornel.sources.store import Store, Version

# Callback that publishes one micro-batch on top of a version in a single commit.
ApplyBatch = Callable[[Version, DataFrame], Version]


def run_stream(
    store: Store,
    name: str,
    stream_df: DataFrame,
    apply_batch: ApplyBatch,
    interval: str | None = None,
    output_mode: str = "append",
) -> Version:
    """Process all available data and stop, or keep polling if a trigger ``interval`` is given.

    The batch ID is committed with the batch's tables, so a batch replayed after a restart is
    detected and skipped. The checkpoint is kept in the store because neither is usable without
    the other. The stream must be the store's only writer while it runs, so it also runs compaction.
    """
    last_batch_key = f"last_batch_of_{name}"

    def apply_once(batch: DataFrame, batch_id: int) -> None:
        version = store.latest()
        if (
            last_batch_key in version.notes
            and batch_id <= version.notes[last_batch_key]
        ):
            # Stateful operators commit their state only after the batch has been consumed.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(store.spark):
            new_version = apply_batch(
                replace(version, notes={**version.notes, last_batch_key: batch_id}),
                batch,
            )
        compact_fragmented_partitions(version, new_version)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    (
        stream_df.writeStream.foreachBatch(apply_once)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/_streams/{name}")
        .trigger(**trigger)
        .start()
        .awaitTermination()
    )
    if last_batch_key not in store.latest().notes:
        # No data has landed yet. Apply an empty batch so the tables exist for readers.
        apply_once(constant_rows(store.spark, [], stream_df.schema), -1)
    return store.latest()
