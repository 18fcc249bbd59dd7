"""Shared job utilities for batch ingestion, concurrent writes and logging."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from erario.sources.scratch import scratch_scope

log = logging.getLogger("erario")

MAX_LOGGED_ROWS = 50

Result = TypeVar("Result")


class StreamJob(ABC):
    """An idempotent job that updates tables from a stream. Replayed input has no effect."""

    def changes(self, df: DataFrame) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches the job writes."""
        return df

    @abstractmethod
    def absorb(self, changes_df: DataFrame, /) -> None:
        """Write one batch of changes."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""


class MergeJob(StreamJob):
    """A job that does not use Spark's state store, so it also accepts standalone batches in any order."""

    def apply(self, df: DataFrame) -> None:
        """Process one batch of input."""
        with scratch_scope():
            self.absorb(self.changes(df))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def log_rows(title: str, df: DataFrame, level: int = logging.INFO) -> None:
    """Log up to ``MAX_LOGGED_ROWS`` rows of a summary. The full summary is available in the job's result."""
    if not log.isEnabledFor(level):
        return
    rows = df.take(MAX_LOGGED_ROWS + 1)
    for row in rows[:MAX_LOGGED_ROWS]:
        log.log(
            level,
            "%s: %s",
            title,
            ", ".join(f"{name}={value}" for name, value in row.asDict().items()),
        )
    if len(rows) > MAX_LOGGED_ROWS:
        log.log(level, "%s: more rows follow in the job's result", title)
