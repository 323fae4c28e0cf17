"""How many rows reach a Python worker at once."""

from __future__ import annotations

from pyspark.sql import SparkSession

TEXTS_PER_BATCH = 1_000


def shorten_batches() -> None:
    """Let the active session send texts to Python workers 1,000 at a time, or fewer if it does so.

    Whole texts are long: Spark's usual 10,000 rows would take several hundred MB in each worker.
    """
    setting, conf = "spark.sql.execution.arrow.maxRecordsPerBatch", SparkSession.active().conf
    if not 0 < int(conf.get(setting)) <= TEXTS_PER_BATCH:
        conf.set(setting, TEXTS_PER_BATCH)
