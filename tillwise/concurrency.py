"""Utilities for submitting independent Spark jobs concurrently."""

import threading
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_THREADS = 32


class ConcurrencyLimiter:
    """A weighted semaphore that enforces one shared limit across nested thread pools."""

    def __init__(self, total_permits: int) -> None:
        self._total = self._free = total_permits
        self._changed = threading.Condition()

    @contextmanager
    def holding(self, permits: int) -> Iterator[None]:
        """Acquire ``permits``, blocking until they are available, and release them on exit.

        A request above the total takes all permits and runs exclusively.
        """
        permits = min(permits, self._total)
        with self._changed:
            self._changed.wait_for(lambda: self._free >= permits)
            self._free -= permits
        try:
            yield
        finally:
            with self._changed:
                self._free += permits
                self._changed.notify_all()


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool and return the results in input order.

    The threads only submit jobs and wait. They inherit the caller's job group and scheduler pool,
    so cancelling the caller's jobs cancels theirs too.
    """
    with ThreadPoolExecutor(MAX_THREADS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Any]) -> list:
    """Call ``funcs`` concurrently and return their results in input order."""
    return map_concurrently(spark, lambda func: func(), funcs)
