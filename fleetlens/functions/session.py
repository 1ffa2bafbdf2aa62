"""Session settings that hold for a few steps of a job only."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Rows (about) that a task gets after a shuffle.
TASK_ROWS = 500_000


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, object]) -> Iterator[None]:
    """Other ``settings`` for the actions inside; afterwards the session has its own again.

    A DataFrame that is only returned from inside runs later, with the session's own settings.
    """
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def tasks_of_bounded_rows(spark: SparkSession, n_rows: int):
    """Shuffle partitions for steps over ``n_rows`` rows, so that a task sorts about ``TASK_ROWS``.

    Spark merges partitions by their compressed size. Ticks shrink to a few bytes each, so a
    merged partition would be millions of rows that a task unpacks and sorts in memory.
    """
    n = max(spark.sparkContext.defaultParallelism, math.ceil(n_rows / TASK_ROWS))
    return session_settings(
        spark, {"spark.sql.shuffle.partitions": n, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
