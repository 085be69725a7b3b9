"""Jobs that publish pending requests. Each run atomically overwrites the previous output."""

from ritornel.plans.fetching.work_lists import WORK_LISTS, WorkLists
from ritornel.sources.store import Replace, Store, Version

FETCH_QUEUE = "fetch_queue"


def publish_fetch_queue(store: Store, work_lists: WorkLists) -> Version:
    """Overwrite the fetch queue in ``store`` as plain Parquet, partitioned by service."""
    return store.latest().publish(
        FETCH_QUEUE, {FETCH_QUEUE: Replace(work_lists.queue(), "source_id")}
    )


def publish_work_list(store: Store, work_lists: WorkLists, name: str) -> Version:
    """Overwrite the ``due_<name>`` table in ``store`` with the named list from ``WORK_LISTS``."""
    table = f"due_{name}"
    return store.latest().publish(table, {table: Replace(WORK_LISTS[name](work_lists))})
