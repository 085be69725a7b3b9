"""Fault injection for simulating job failures at commit time."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from ritornel.sources.store import Version


@contextmanager
def stopped_at_commit(job: str | None = None, after: bool = False) -> Iterator[None]:
    """Inject a failure just before or after the job commits, and assert that the block raises it."""
    original_commit = Version.commit

    def failing_commit(version: Version, **notes) -> Version:
        if job not in (None, version.job):
            return original_commit(version, **notes)
        if after:
            original_commit(version, **notes)
        raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(Version, "commit", failing_commit)
        yield
