"""Streaming state tables indexed by name, for commands that operate on any store."""

from ritornel.sources.store import Version
from ritornel.streaming.current import CURRENT_TABLE
from ritornel.streaming.rankings import TOTALS_TABLE
from ritornel.streaming.registry import REGISTRY_TABLE

RUNNING_TABLES = {
    table.name: table for table in (CURRENT_TABLE, REGISTRY_TABLE, TOTALS_TABLE)
}


def compact_running_tables(version: Version) -> Version:
    """Return a version with each running table's files compacted to one row per key."""
    for table in RUNNING_TABLES.values():
        version = table.fold(version)
    return version
