"""Fault injection helpers for crash recovery tests."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from kerbflow import Lakehouse


class SimulatedCrash(RuntimeError):
    """Raised to simulate a process crash."""


@contextmanager
def stopped_at(owner: object, method: str, call: int = 1) -> Iterator[None]:
    """Make the n-th call to a method raise instead of running, and assert that the block fails."""
    original = getattr(owner, method)
    call_counter = count(1)

    def crash_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise SimulatedCrash("stopped on purpose")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(owner, method, crash_on_nth_call)
        yield


def reopen_lakehouse(lake: Lakehouse, **overrides) -> Lakehouse:
    """Return a new Lakehouse on the same storage to simulate a process restart."""
    kwargs = {"settings": lake.settings, "namespaces": lake.namespaces} | overrides
    return Lakehouse(lake.spark, lake.root.path, **kwargs)
