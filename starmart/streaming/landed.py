"""Continuous staging of landed extract lines into typed regional rows.

Lines arrive in any split into micro-batches; a file's header (line 1) may arrive after some
of its data lines. Micro-batch ``k`` writes, each into a write-once attempt folder (see
:mod:`starmart.streaming.commits`):

* ``headers``    the headers of all files so far (one small row per file)
* ``staged``     typed rows of kept lines whose header is known
* ``quarantine`` lines with more fields than their header
* ``pending``    all data lines whose header has not arrived yet

A batch reads only the newest ``headers`` and ``pending``, and writes both anew: its own lines and those
that were waiting are parsed against all headers, and what still has none waits on. So each line is staged
exactly once, and a batch costs the same however many came before. With Spark's checkpoint replaying an
unfinished batch on the same input, a restart at any point neither loses nor repeats a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starmart.plans import landed as L
from starmart.session import remove_written
from starmart.streaming.commits import attempt_path, commit, committed, new_attempt, read_committed

LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


HEADER_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("header_raw", T.ArrayType(T.StringType())),
        T.StructField("header", T.ArrayType(T.StringType())),
        T.StructField("header_fields", T.IntegerType()),
    ]
)
PENDING_SCHEMA = T.StructType([f for f in LINE_SCHEMA.fields if f.name != "line_id"])


STAGED_SCHEMA = "file_name string, line_no bigint, " + ", ".join(f"{c} {t}" for c, t in L.LANDED_TYPES.items())
QUARANTINE_SCHEMA = "file_name string, line_no bigint, line string, n_fields int, header_fields int"


def stage_batch(batch: DataFrame, batch_id: int, out: str, replaced: list[str] | None = None) -> None:
    """Process one micro-batch of landed lines into the tables under ``out``.

    ``replaced`` lists the headers and pending lines that this run wrote in its last batch. They are removed
    once this batch is committed, and the list then names its own.
    """
    spark = batch.sparkSession
    done = committed(spark, out)
    if batch_id in done:
        return
    newest, attempt = max((b for b in done if b < batch_id), default=None), new_attempt()
    current = {table: attempt_path(out, table, batch_id, attempt) for table in ("headers", "pending")}
    lines = batch.select("file_name", "line_no", "line").persist()
    try:
        known = read_committed(spark, out, "headers", HEADER_SCHEMA, done, keep=lambda b: b == newest)
        waiting = read_committed(spark, out, "pending", PENDING_SCHEMA, done, keep=lambda b: b == newest)
        known.unionByName(L.headers(lines)).dropDuplicates(["file_name"]).write.parquet(current["headers"])
        headers = spark.read.schema(HEADER_SCHEMA).parquet(current["headers"])
        parsed = L.data_lines(lines.unionByName(waiting), headers, how="left").persist()
        parsed.where("header is null").select("file_name", "line_no", "line").write.parquet(current["pending"])
        headed = parsed.where("header is not null")
        L.typed(L.scanned(headed)).write.parquet(attempt_path(out, "staged", batch_id, attempt))
        L.quarantined(headed).write.parquet(attempt_path(out, "quarantine", batch_id, attempt))
        parsed.unpersist()
        commit(spark, out, batch_id, attempt)
    finally:
        lines.unpersist()
    if replaced is not None:
        for path in replaced:
            remove_written(spark, path)
        replaced[:] = current.values()


def start_landed_stage(
    lines: DataFrame,
    out: str,
    checkpoint: str,
    *,
    available_now: bool = True,
) -> StreamingQuery:
    """Start staging a stream of landed lines; progress is kept under ``checkpoint``."""
    replaced: list[str] = []
    writer = lines.writeStream.foreachBatch(lambda df, k: stage_batch(df, k, out, replaced)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def staged_rows(spark: SparkSession, out: str) -> DataFrame:
    """The staged table so far: one typed row per kept data line."""
    return read_committed(spark, out, "staged", STAGED_SCHEMA, committed(spark, out))


def quarantined_rows(spark: SparkSession, out: str) -> DataFrame:
    """Lines set aside so far for having too many fields."""
    return read_committed(spark, out, "quarantine", QUARANTINE_SCHEMA, committed(spark, out))
