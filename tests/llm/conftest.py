"""Fixtures that make small corpora exercise the same code paths as large ones."""

import pytest


@pytest.fixture
def small_batches(spread_out, configure) -> None:
    """Split partitions into small Arrow batches so that groups span batch boundaries."""
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "23"})
