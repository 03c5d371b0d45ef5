"""Fault injection that simulates a node failure at a chosen point in a job."""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch


class SimulatedCrash(Exception):
    pass


@contextmanager
def stop_at(owner: object, name: str, call: int = 1) -> Iterator[None]:
    """Patch a function or method to raise ``SimulatedCrash`` in place of its ``call``-th call."""
    original = getattr(owner, name)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) == call:
            raise SimulatedCrash(f"stopped before {name}")
        return original(*args, **kwargs)

    with patch.object(owner, name, wrapper):
        yield
