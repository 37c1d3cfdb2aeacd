"""Fault injection for simulating a crash at a chosen step of a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest import mock


class Stop(Exception):
    """Raised to simulate a crash."""


@contextmanager
def inject_failure(
    owner: type, method: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Raise :class:`Stop` before the given call of a method, or after it if ``after`` is set."""
    original = getattr(owner, method)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Stop

    with mock.patch.object(owner, method, wrapper):
        yield
