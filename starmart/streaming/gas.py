"""Yearly department gas statistics kept current as monthly indicator rows arrive.

The yearly mean, minimum and maximum are a streaming aggregation: Spark keeps one small state
per (department, year) in its checkpointed state store, so late months and revised figures
update their year whenever they arrive, and no row is dropped for being late (there is no
watermark; the number of groups is bounded by departments times years). Each micro-batch
publishes the whole current result as a new write-once version (see
:mod:`starmart.streaming.commits`); the newest committed version is the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmart.plans import energy as E
from starmart.streaming.commits import attempt_path, commit, committed, new_attempt, read_committed


def yearly_gas(monthly: DataFrame) -> DataFrame:
    """The yearly statistics of raw monthly rows (staged on the way)."""
    staged = E.stage_without(monthly.select(*E.GAS_MONTH_DEPT), ["geom", "centroid"])
    return E.gas_yearly(staged)


YEARLY_SCHEMA = "code_departement string, annee int, avg_igrm double, min_igrm double, max_igrm double"


def _publish(batch: DataFrame, batch_id: int, out: str) -> None:
    spark = batch.sparkSession
    if batch_id in committed(spark, out):
        return
    attempt = new_attempt()
    batch.write.parquet(attempt_path(out, "yearly", batch_id, attempt))
    commit(spark, out, batch_id, attempt)


def start_gas_yearly(
    monthly: DataFrame,
    out: str,
    checkpoint: str,
    *,
    available_now: bool = True,
) -> StreamingQuery:
    """Start maintaining the yearly table under ``out``; progress and state live under ``checkpoint``."""
    writer = (
        yearly_gas(monthly)
        .writeStream.outputMode("complete")
        .foreachBatch(lambda df, k: _publish(df, k, out))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_yearly(spark: SparkSession, out: str) -> DataFrame:
    """The newest committed version of the yearly table."""
    done = committed(spark, out)
    latest = max(done, default=None)
    return read_committed(spark, out, "yearly", YEARLY_SCHEMA, done, keep=lambda b: b == latest)
