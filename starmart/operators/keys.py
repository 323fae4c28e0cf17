"""Key operators: distinct members, conformed key sets, first-seen surrogate ids, serial ids.

Numbering is distributed. Rows are grouped into blocks that are contiguous in the numbering
order; each block is numbered on its own, and a prefix sum over the (much smaller) table of
block sizes gives each block its offset. No window ever runs over all rows in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.joins import lookup_join
from starmart.session import Workspace

# Rows of the numbering order that share one block: one block holds at most this many members.
DEFAULT_BLOCK_WIDTH = 1 << 16


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``columns``; NULL is a value."""
    return df.select(*[F.col(f"`{c}`") for c in columns]).distinct()


def members_by_set(df: DataFrame, sets: Sequence[Sequence[str]], order: str) -> tuple[DataFrame, dict[tuple[str, ...], int]]:
    """Distinct members of several column sets of ``df`` from one scan and one shuffle.

    Returns a frame with the columns of all sets, ``order`` (the smallest one at which a member occurs)
    and ``member_set``, beside the number that ``member_set`` has for each set. NULL is a value.
    """
    columns = list(dict.fromkeys(c for columns in sets for c in columns))
    named = [F.col(f"`{c}`") for c in columns]
    # The grouping id has a bit for every column, set where the column isn't part of the row's set.
    numbers = {tuple(s): int("".join("01"[c not in s] for c in columns), 2) for s in sets}
    grouped = df.groupingSets([[F.col(f"`{c}`") for c in s] for s in sets], *named)
    return grouped.agg(F.min(order).alias(order), F.grouping_id(*named).alias("member_set")), numbers


def conform_keys(frames: Sequence[DataFrame]) -> DataFrame:
    """Set union of key lists with equal column names (a full outer natural join of distinct lists)."""
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other)
    return out.distinct()


def prefix_aggregate(
    df: DataFrame,
    block: Sequence[Column],
    within: Sequence[Column],
    value: Column,
    out: str,
    how: str = "sum",
) -> DataFrame:
    """Add ``out``: the sum (``how='sum'``, 0 when nothing comes earlier) or the maximum
    (``how='max'``, NULL when nothing comes earlier) of ``value`` over all earlier rows.

    The order is ``block`` then ``within``; ``block`` must be constant on contiguous stretches of
    it. Each block is aggregated in its own task, and only the per-block totals, one row per
    block, are ordered globally.
    """
    agg = F.sum if how == "sum" else F.max
    framed = df.withColumn("__blk", F.struct(*block)).withColumn("__w", value)
    before = Window.partitionBy("__blk").orderBy(*within).rowsBetween(Window.unboundedPreceding, -1)
    framed = framed.withColumn("__in", agg("__w").over(before))
    totals = framed.groupBy("__blk").agg(agg("__w").alias("__bw"))
    earlier_blocks = Window.orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("__boff", agg("__bw").over(earlier_blocks))
    combined = lookup_join(framed, totals, ["__blk"], ["__boff"], null_safe=False)
    if how == "sum":
        result = F.coalesce(F.col("__boff"), F.lit(0)) + F.coalesce(F.col("__in"), F.lit(0))
    else:
        result = F.greatest(F.col("__boff"), F.col("__in"))
    return combined.withColumn(out, result).drop("__blk", "__w", "__in", "__boff")


def prefix_offsets(
    df: DataFrame,
    block: Sequence[Column],
    within: Sequence[Column],
    weight: Column,
    out: str,
) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over all rows that come earlier in the order."""
    summed = prefix_aggregate(df, block, within, weight.cast("long"), out, "sum")
    return summed.withColumn(out, F.col(out).cast("long"))


def latest_before(
    df: DataFrame,
    order: str,
    value: str,
    out: str,
    *,
    block_width: int = DEFAULT_BLOCK_WIDTH,
) -> DataFrame:
    """Add ``out``: the largest ``value`` on rows with a smaller ``order`` (NULL for the first).

    ``order`` must be a unique integer position (e.g. a line number); rows are never gathered
    into one task, whatever the table size.
    """
    block = [F.floor(F.col(order) / F.lit(block_width))]
    return prefix_aggregate(df, block, [F.col(order)], F.col(value), out, "max")


def first_seen_ids(
    members: DataFrame,
    key: Sequence[str],
    first: str,
    id_col: str,
    *,
    rank: str | None = None,
    start: int = 0,
    block_width: int = DEFAULT_BLOCK_WIDTH,
) -> DataFrame:
    """Dense ids ``start, start+1, ...`` for members ordered by ``(rank, first, key)``.

    ``members`` has one row per member with ``first``, its first position (e.g. the smallest
    line number at which it occurs), and optionally ``rank`` (e.g. which source it came from).
    Ties on ``first`` are broken by the key, NULLs last, so the ids depend only on the data and
    never on how it is split into partitions.
    """
    order_key = [F.col(f"`{k}`").asc_nulls_last() for k in key]
    block = ([F.col(rank)] if rank else []) + [F.floor(F.col(first) / F.lit(block_width))]
    within = ([F.col(rank)] if rank else []) + [F.col(first)] + order_key
    numbered = prefix_offsets(members, block, within, F.lit(1), "__pos")
    return numbered.withColumn(id_col, (F.col("__pos") + F.lit(start)).cast("long")).drop("__pos")


def first_seen_members(
    sources: Sequence[DataFrame],
    key: Sequence[str],
    order: str,
    id_col: str,
    *,
    start: int = 0,
    block_width: int = DEFAULT_BLOCK_WIDTH,
) -> DataFrame:
    """Distinct ``key`` members of several sources with first-seen ids.

    Members of the first source come first, in the order of the smallest ``order`` value at
    which each occurs there; members new in a later source follow in the same way. Each source
    is reduced to one row per member by a partial (map-side) aggregation before any shuffle.
    """
    firsts = None
    for rank, src in enumerate(sources):
        part = src.groupBy(*[F.col(f"`{k}`") for k in key]).agg(F.min(F.col(order).cast("long")).alias("__first"))
        part = part.withColumn("__rank", F.lit(rank))
        firsts = part if firsts is None else firsts.unionByName(part)
    if len(sources) > 1:
        firsts = firsts.groupBy(*[F.col(f"`{k}`") for k in key]).agg(
            F.min(F.struct("__rank", "__first")).alias("__rf")
        )
        firsts = firsts.select(
            *[F.col(f"`{k}`") for k in key], F.col("__rf.__rank").alias("__rank"), F.col("__rf.__first").alias("__first")
        )
    ids = first_seen_ids(firsts, key, "__first", id_col, rank="__rank", start=start, block_width=block_width)
    return ids.select(*[F.col(f"`{k}`") for k in key], F.col(id_col))


def serial_ids(
    df: DataFrame,
    group: str,
    position: str,
    id_col: str,
    *,
    start: int = 1,
    block_width: int = DEFAULT_BLOCK_WIDTH,
) -> DataFrame:
    """Gap-free ids ``start, start+1, ...`` in the order of ``(group, position)``.

    ``position`` must number the rows of each group 0, 1, 2, ... (e.g. an element's place in
    its array). Rows are never ordered globally: each group's offset is a prefix sum over the
    table of group sizes, and a row's id is its group offset plus its position.
    """
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("__n"))
    block = [F.floor(F.col(group) / F.lit(block_width))]
    offsets = prefix_offsets(sizes, block, [F.col(group)], F.col("__n"), "__off")
    out = lookup_join(df, offsets, [group], ["__off"], null_safe=False)
    return out.withColumn(id_col, (F.col("__off") + F.col(position) + F.lit(start)).cast("long")).drop("__off")


def partition_offsets(placed: DataFrame) -> DataFrame:
    """``part``, ``first`` (its smallest ``place``) and ``before`` (rows in earlier parts), one row per partition."""
    sizes = placed.groupBy(F.shiftright("place", 33).alias("part")).agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("part", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))


def number_rows(df: DataFrame, order: Sequence[str], id_col: str, *, start: int = 1, work: Workspace | None = None) -> DataFrame:
    """Gap-free ids ``start, start+1, ...`` for all rows in the order of the columns ``order``.

    Rows are dealt out by ranges of that order, sorted inside each, and written with their place (in
    ``work``, or a workspace of their own). A row's id is its place in its partition plus the number of rows
    in the partitions before, so the lookup has one row per partition. Rows equal in ``order`` share their
    ids out in any way.
    """
    columns = [F.col(f"`{c}`") for c in order]
    ranged = df.repartitionByRange(*columns).sortWithinPartitions(*columns)
    # The upper bits of this number are the partition's, the lower ones count its rows.
    placed = (work or Workspace(df.sparkSession, "numbered")).keep(ranged.withColumn("place", F.monotonically_increasing_id()), "rows")
    numbered = lookup_join(placed.withColumn("part", F.shiftright("place", 33)), partition_offsets(placed), ["part"], ["first", "before"], null_safe=False)
    return numbered.select(*[F.col(f"`{c}`") for c in df.columns], (F.col("before") + F.col("place") - F.col("first") + F.lit(start)).cast("long").alias(id_col))


def add_unknown_member(dim: DataFrame, values: Mapping[str, Any]) -> DataFrame:
    """Append one sentinel row (UNION ALL), typed like the dimension's columns."""
    types = {f.name: f.dataType for f in dim.schema.fields}
    row = dim.sparkSession.range(1).select(
        *[F.lit(values.get(name)).cast(types[name]).alias(name) for name in dim.columns]
    )
    return dim.unionByName(row)


def empty_like(df: DataFrame) -> DataFrame:
    """An empty frame with the schema of ``df``."""
    return df.sparkSession.createDataFrame([], T.StructType(df.schema.fields))
