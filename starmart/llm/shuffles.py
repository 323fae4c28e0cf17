"""How long shuffle files stay on the executors' disks."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove the shuffle files of each action in this block as soon as it ends.

    For results that are written or collected once: running the same frame again would shuffle again.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)
