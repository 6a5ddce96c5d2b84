"""Fault injection helpers that simulate a job crash just before or after a commit."""

from __future__ import annotations

from contextlib import AbstractContextManager
from unittest.mock import patch

from tripledger.sinks.store import Store


class Stop(Exception):
    """Raised to simulate a job being killed."""


def stop_before_commit() -> AbstractContextManager:
    """Simulate a crash after all data is written but before it is committed."""
    return patch.object(Store, "commit", side_effect=Stop)


def stop_after_commit() -> AbstractContextManager:
    """Simulate a crash after the commit succeeds but before it is acknowledged to the caller."""
    original_commit = Store.commit

    def commit_and_stop(store: Store, **metadata) -> None:
        original_commit(store, **metadata)
        raise Stop

    return patch.object(Store, "commit", commit_and_stop)
