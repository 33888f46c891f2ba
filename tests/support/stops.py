"""Inject a failure partway through a job."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from salesloom import TableStore


@contextmanager
def stopped_at(table: str) -> Iterator[None]:
    """Make the job inside the block fail when it tries to publish ``table``."""
    original_publish = TableStore.publish

    def publish_or_raise(store, name, rows):
        if name == table:
            raise InterruptedError(name)
        return original_publish(store, name, rows)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(TableStore, "publish", publish_or_raise)
        yield
