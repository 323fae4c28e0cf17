"""Exact duplicates by sorting the texts themselves.

Splitters sampled from the data deal the normalised texts out by range, each range is sorted
(on disk where it must be), and every text is compared in full with the one before it. Equal
texts are neighbours, so one pass over each range finds the groups. The row id is part of the
order: a text that a third of all rows share is spread over as many ranges as it fills, and the
groups that reach a range's end are joined up afterwards from two rows per range.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import fresh_dir

#: Leading characters of a text that the order starts with; the digest of the whole text follows.
#: Sampled splitters are sent to the driver, so their size must not depend on the texts.
LEADING = 32


def normalise_spaces(text: Column) -> Column:
    """``text`` with every run of ASCII white space as one space; NULL as the empty text.

    Single spaces are already what they should be, so the pattern leaves them out.
    """
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def _runs(id_type: pa.DataType):
    """Per range of sorted texts: every row with its run's first id, size and place."""
    schema = pa.schema([("id", id_type), ("keep_id", id_type), ("group_size", pa.int64()), ("kept", pa.bool_()), ("text_sha256", pa.string()), ("run", pa.int64()), ("at_edge", pa.bool_())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = TaskContext.get().partitionId() << 32
        first, ids, digest, before = True, [], None, None
        done: list[list] = [[] for _ in schema]

        def close(last: bool) -> None:
            nonlocal run, first
            n = len(ids)
            for column, values in zip(done, (ids, [ids[0]] * n, [n] * n, [True] + [False] * (n - 1), [digest] * n, [run] * n, [first or last] * n)):
                column.extend(values)
            run, first = run + 1, False

        def flushed() -> pa.RecordBatch:
            batch = pa.record_batch([pa.array(c, f.type) for c, f in zip(done, schema)], schema=schema)
            for column in done:
                column.clear()
            return batch

        for batch in batches:
            if not batch.num_rows:
                continue
            texts = batch.column("content")
            same = [ids != [] and texts[0].as_py() == before, *pc.equal(texts[1:], texts[:-1]).to_pylist()]
            for one, sha, repeated in zip(batch.column("id").to_pylist(), batch.column("digest").to_pylist(), same):
                if ids and not repeated:
                    close(False)
                    ids = []
                ids.append(one)
                digest = sha
            before = texts[-1].as_py()
            if done[0]:
                yield flushed()
        if ids:
            close(True)
            yield flushed()

    return find


def exact_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are the same after each run of ASCII white space is replaced by one
    space; NULL counts as empty. Of equal texts the row with the smallest id stays (``kept``, one
    row even when ids repeat; a NULL id comes last). ``text_sha256`` is over the normalised text.
    Other columns are not read, and an empty table gives an empty result. Groups are compared in
    full inside a range; where a group runs on into the next range, the digests are compared.
    """
    spark = docs.sparkSession
    kind = docs.schema[id_col].dataType
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), normalise_spaces(F.col(f"`{text_col}`")).alias("content"))
    keyed = texts.select("id", "content", F.sha2("content", 256).alias("digest"))
    order = [F.substring("content", 1, LEADING), F.col("digest"), F.asc_nulls_last("id")]
    ranged = keyed.repartitionByRange(*order).sortWithinPartitions(*order)
    id_type = pa.string() if kind.typeName() == "string" else pa.int32() if kind.typeName() == "integer" else pa.int64()
    columns = f"id {kind.simpleString()}, keep_id {kind.simpleString()}, group_size bigint, kept boolean, text_sha256 string, run bigint, at_edge boolean"
    path = f"{fresh_dir(spark, 'exact-dedup')}/runs"
    ranged.mapInArrow(_runs(id_type), columns).write.parquet(path)
    rows = spark.read.schema(columns).parquet(path)

    # At most two runs of a range can go on in a neighbour: this table has two rows per range.
    edges = rows.where("at_edge and kept").select("run", "text_sha256", "keep_id", "group_size")
    in_order = Window.orderBy("run")
    starts = F.coalesce((F.col("text_sha256") != F.lag("text_sha256").over(in_order)).cast("int"), F.lit(1))
    grouped = edges.withColumn("starts", starts).withColumn("joined", F.sum("starts").over(in_order))
    whole = Window.partitionBy("joined").orderBy("run").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    joined = grouped.select(
        "run", F.first("keep_id").over(whole).alias("whole_keep_id"), F.sum("group_size").over(whole).alias("whole_size"), (F.col("starts") == 1).alias("leads")
    )
    merged = rows.join(F.broadcast(joined), "run", "left")
    known = F.col("leads").isNotNull()
    return merged.select(
        F.col("id").alias(id_col),
        F.when(known, F.col("whole_keep_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("whole_size", "group_size").alias("group_size"),
        (F.col("kept") & F.coalesce("leads", F.lit(True))).alias("kept"),
        "text_sha256",
    )
