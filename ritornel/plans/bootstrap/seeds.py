"""Seed data for the two static reference tables."""

from collections.abc import Collection

from ritornel.catalog import Catalog
from ritornel.operators.frames import constant_rows
from ritornel.schemas import MUSIC_SERVICE, POP_MEASURE_TYPE
from ritornel.services import MEASURES, SERVICE_NAMES


def register_sources(
    catalog: Catalog, source_ids: Collection[int] = tuple(SERVICE_NAMES)
) -> Catalog:
    """Insert the given services and their measures if missing. Existing rows are never updated."""
    seeds = {
        MUSIC_SERVICE: [
            (source_id, SERVICE_NAMES[source_id]) for source_id in source_ids
        ],
        POP_MEASURE_TYPE: [
            (measure.type_id, measure.type_name, measure.source_id)
            for measure in MEASURES
            if measure.source_id in source_ids
        ],
    }
    for table, rows in seeds.items():
        existing_ids = {
            row[0] for row in catalog.table(table.name).select(*table.key).collect()
        }
        if missing_rows := [row for row in rows if row[0] not in existing_ids]:
            inserts = constant_rows(catalog.spark, missing_rows, table.schema)
            catalog = catalog.append(**{table.name: inserts})
    return catalog
