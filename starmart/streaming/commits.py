"""Write-once micro-batch outputs with commit markers.

A micro-batch writes its tables into a folder of its own attempt, ``<table>/batch=k/attempt=a``,
and, once every table is written, a marker ``_commits/batch=k/attempt=a``. Readers use, for each
batch, the committed attempt with the smallest name, so output of an attempt that stopped
halfway is never read and nothing is ever overwritten or deleted. A batch that Spark replays
after a restart finds its commit and does nothing; if the earlier attempt had not committed, the
replay writes a new attempt, which holds the same rows because a replayed batch has the same
input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def new_attempt() -> str:
    return "a" + uuid.uuid4().hex


def committed(spark: SparkSession, out: str) -> dict[int, str]:
    """Batch id -> committed attempt (the smallest committed name) of the folder ``out``."""
    try:
        marks = spark.read.schema("done boolean, batch bigint, attempt string").json(f"{out}/_commits")
        rows = marks.groupBy("batch").agg(F.min("attempt").alias("attempt")).collect()
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return {}
    return {int(r["batch"]): r["attempt"] for r in rows}


def commit(spark: SparkSession, out: str, batch_id: int, attempt: str) -> None:
    """Mark an attempt of a batch as complete; written after all of its tables."""
    spark.createDataFrame([(True,)], "done boolean").coalesce(1).write.mode("errorifexists").json(
        f"{out}/_commits/batch={batch_id}/attempt={attempt}"
    )


def attempt_path(out: str, table: str, batch_id: int, attempt: str) -> str:
    return f"{out}/{table}/batch={batch_id}/attempt={attempt}"


def read_committed(
    spark: SparkSession,
    out: str,
    table: str,
    schema: T.StructType,
    batches: dict[int, str],
    keep=lambda batch: True,
) -> DataFrame:
    """Rows of ``table`` from the committed attempts of the batches that ``keep`` accepts."""
    paths = [attempt_path(out, table, b, a) for b, a in sorted(batches.items()) if keep(b)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
