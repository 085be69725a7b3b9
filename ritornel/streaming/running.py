"""Keyed merge-on-read aggregate tables, where each batch writes only its changes."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from ritornel.sources.scratch import materialize_with_count
from ritornel.sources.store import Append, Replace, Version, Write


class Upsert(NamedTuple):
    """The writes and commit metadata for a batch, plus the table's resulting ``rows``."""

    writes: dict[str, Write]
    notes: dict[str, int]
    rows: DataFrame


@dataclass(frozen=True)
class RunningAggregateTable:
    """A merge-on-read aggregate table. ``combine`` merges partial aggregates into one row per key.

    Each batch appends one delta row per affected key, and ``read`` merges these with the base rows.
    Once there are as many delta rows as base rows, the table is compacted to one row per key. This
    bounds read amplification at 2x, and total rows written at 3x the rows changed by the batches.
    """

    name: str
    combine: Callable[[DataFrame], DataFrame]

    def read(self, version: Version) -> DataFrame:
        """Read the table, merging any delta rows into one row per key."""
        stored_df = version.read(self.name)
        return self.combine(stored_df) if version.notes.get(self._note) else stored_df

    def upsert(self, version: Version, partial_aggs: DataFrame) -> Upsert:
        """Build the upsert that merges a batch's partial aggregates into the table."""
        changes, num_changes = materialize_with_count(self.combine(partial_aggs))
        if self.name not in version.tables:
            return self._folded(changes)
        merged_df = self.combine(version.union_stored(self.name, changes))
        num_stored = version.read(self.name).count()
        num_delta_rows = version.notes.get(self._note, num_stored) + num_changes
        if 2 * num_delta_rows >= num_stored + num_changes:
            return self._folded(merged_df)
        return Upsert(
            {self.name: Append(changes)}, {self._note: num_delta_rows}, merged_df
        )

    def fold(self, version: Version) -> Version:
        """Return a version whose files are compacted to one row per key, for external readers."""
        if not version.notes.get(self._note):
            return version
        writes, notes, _ = self._folded(self.read(version))
        return version.publish("fold", writes, **notes)

    @property
    def _note(self) -> str:
        return f"unfolded_rows_of_{self.name}"

    def _folded(self, df: DataFrame) -> Upsert:
        return Upsert({self.name: Replace(df)}, {self._note: 0}, df)
