"""The catalog: nine tables of composers, performers, works, recordings and their popularity."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit

from ritornel.operators.frames import union_all
from ritornel.schemas import CATALOG_TABLES, Table
from ritornel.sources.tables import conform_to_schema, empty_table


def _table_property(name: str) -> property:
    return property(lambda catalog: catalog.table(name), doc=f"The ``{name}`` table.")


@dataclass(frozen=True)
class Catalog:
    """An immutable view of the nine catalog tables. Plans take a catalog and return a new one.

    Tracks replacements and appends since it was read, so publishing writes only the changes.
    ``last_ids`` holds the highest assigned id per id column, where known. ``stored_recently`` is
    set when the stored dates are known, and loads popularity readings while skipping older dates.
    """

    spark: SparkSession
    stored: Callable[[Table], DataFrame]
    replaced: Mapping[str, DataFrame] = field(default_factory=dict)
    appended: Mapping[str, DataFrame] = field(default_factory=dict)
    last_ids: Mapping[str, int] = field(default_factory=dict)
    stored_recently: Callable[[Table], DataFrame] | None = None

    composer = _table_property("composer")
    performer = _table_property("performer")
    song = _table_property("song")
    recording = _table_property("recording")
    recording_performer = _table_property("recording_performer")
    recording_source = _table_property("recording_source")
    popularity_measure = _table_property("popularity_measure")
    music_service = _table_property("music_service")
    pop_measure_type = _table_property("pop_measure_type")

    @classmethod
    def empty(cls, spark: SparkSession) -> Catalog:
        """Create a catalog with empty tables."""
        return cls(spark, lambda table: empty_table(spark, table))

    def table(self, name: str) -> DataFrame:
        """Return the named table, including pending replacements and appends."""
        df = (
            self.replaced[name]
            if name in self.replaced
            else self.stored(CATALOG_TABLES[name])
        )
        return df.unionByName(self.appended[name]) if name in self.appended else df

    def recent_readings(self) -> DataFrame:
        """Return all readings for the latest date, pruning older dates where storage allows."""
        return replace(
            self, stored=self.stored_recently or self.stored
        ).popularity_measure

    def replace(self, **tables: DataFrame) -> Catalog:
        """Overwrite the named tables to update or delete rows. Use ``append`` for new ids."""
        replacements = {
            name: conform_to_schema(df, CATALOG_TABLES[name])
            for name, df in tables.items()
        }
        return replace(
            self,
            replaced={**self.replaced, **replacements},
            appended={
                name: df for name, df in self.appended.items() if name not in tables
            },
        )

    def append(self, **tables: DataFrame) -> Catalog:
        """Append to the named tables. Nullable columns are optional; extra columns are ignored."""
        appended = dict(self.appended)
        for name, df in tables.items():
            new_df = conform_to_schema(df, CATALOG_TABLES[name])
            appended[name] = (
                appended[name].unionByName(new_df) if name in appended else new_df
            )
        stale_keys = {CATALOG_TABLES[name].key for name in tables}
        last_ids = {
            name: last_id
            for name, last_id in self.last_ids.items()
            if (name,) not in stale_keys
        }
        return replace(self, appended=appended, last_ids=last_ids)

    def issued(self, **last_ids: int) -> Catalog:
        """Record the high-water mark for each given id column."""
        return replace(self, last_ids={**self.last_ids, **last_ids})

    def with_last_ids(self, *id_columns: str) -> Catalog:
        """Ensure ``last_ids`` covers the given columns, scanning only for the missing ones.

        Dangling foreign keys count as used ids, so orphaned rows never end up referencing a new row.
        """
        missing_columns = [
            column for column in id_columns if column not in self.last_ids
        ]
        if not missing_columns:
            return self
        used_ids_df = union_all(
            self.table(table.name).select(*present_columns)
            for table in CATALOG_TABLES.values()
            if (
                present_columns := [
                    column for column in missing_columns if column in table.columns
                ]
            )
        )
        max_ids_df = used_ids_df.agg(
            *(greatest(F.max(name), lit(0)).alias(name) for name in missing_columns)
        )
        return self.issued(**max_ids_df.first().asDict())
