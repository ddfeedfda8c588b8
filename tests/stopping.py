"""Inject a failure at a chosen step of a job to simulate a crash."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch


class SimulatedFailure(Exception):
    """The failure injected by ``stop_at_call``."""


@contextmanager
def stop_at_call(module, function: str, number: int, after: bool = False):
    """Raise ``SimulatedFailure`` before (or ``after``) the ``number``-th call to ``function``."""
    original = getattr(module, function)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != number:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedFailure

    with patch.object(module, function, inject_failure):
        yield
