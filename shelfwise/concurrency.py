"""Submitting independent Spark jobs side by side from one session.

Writes of small, independent tables each leave most of the cluster idle;
submitting them from a few driver threads lets the scheduler run them
together.  The first failure is raised once every submitted job has ended.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")


def run_all(tasks: dict[str, Callable[[], T]], max_workers: int = 4) -> dict[str, T]:
    """Run named thunks concurrently; return their results by name, in the given order."""
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
    errors = [f.exception() for f in futures.values() if f.exception() is not None]
    if errors:
        raise errors[0]
    return {name: f.result() for name, f in futures.items()}
