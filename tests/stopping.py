"""Helpers to inject a crash at a chosen step and check which files a rerun leaves unchanged."""

from contextlib import contextmanager
from itertools import count

import pytest


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the whole application."""


@contextmanager
def stop_at(owner, method, call, after=False):
    """Raise :class:`SimulatedCrash` before (or ``after``) call number ``call`` of a method."""
    original = getattr(owner, method)
    call_counter = count(1)

    def crash_on_call(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, crash_on_call)
        yield


def snapshot_files(directory):
    files = {(path, path.stat().st_mtime_ns) for path in directory.rglob("part-*")}
    assert files
    return files
