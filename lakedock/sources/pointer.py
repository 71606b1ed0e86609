"""Small, versioned JSON state that lets a job commit its data and progress atomically."""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable
from contextlib import suppress
from functools import wraps
from typing import Any, ParamSpec, TypeVar

from pyspark.sql import SparkSession

from lakedock.sources import storage

CONFLICT_RETRIES = 5

P = ParamSpec("P")
T = TypeVar("T")


class ConcurrentWriteError(RuntimeError):
    """Raised when another job modified the table after it was opened. The failed commit has no effect."""


def retry_on_conflict(change: Callable[P, T]) -> Callable[P, T]:
    """Retry a function that opens and modifies a table when it raises ``ConcurrentWriteError``."""

    @wraps(change)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> T:
        for _ in range(CONFLICT_RETRIES):
            with suppress(ConcurrentWriteError):
                return change(*args, **kwargs)
        return change(*args, **kwargs)

    return wrapper


class VersionPointer:
    """Stores each state in a new, sequentially numbered file, since not all file systems support atomic overwrite."""

    def __init__(self, spark: SparkSession, versions_dir: str):
        self._spark, self._folder = spark, versions_dir
        self.version = self._latest_version()
        self.state: dict[str, Any] = {}
        if self.version:
            self.state = json.loads(storage.read_text(spark, self._file(self.version)))

    def move(self, state: dict[str, Any]) -> None:
        try:
            storage.publish_text(
                self._spark, self._file(self.version + 1), json.dumps(state)
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self._folder} was changed by another job"
            ) from error
        self.version, self.state = self.version + 1, state

    def _file(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous from 1, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not storage.exists(self._spark, self._file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
