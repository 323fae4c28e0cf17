"""Joins in which one key may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_each(rows: DataFrame, single: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """``rows`` joined with ``single``, which has one row for each ``key``, however many ``rows`` share one.

    Spark splits an overfull partition of a join only if it shuffled both sides for that join. A side
    that was grouped by the same key stays where it is, and then the rows of a hot key all meet in one
    task. Joining by the key and its hash makes Spark deal out both sides again.
    """
    hashed = [side.withColumn("__hashed", F.xxhash64(key)) for side in (rows, single)]
    return hashed[0].join(hashed[1], [key, "__hashed"], how).drop("__hashed")
