"""Join operators for star schemas: null-safe lookups and dimension fan-out.

Spark picks the join from the lookup's size in bytes: a small one is broadcast, a larger one is
shuffled, and adaptive execution splits the partitions of hot keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pairs(on: Sequence[str] | Mapping[str, str]) -> list[tuple[str, str]]:
    if isinstance(on, Mapping):
        return list(on.items())
    return [(k, k) for k in on]


def _unique(lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``lookup`` as it is, unless two rows share a key: then the job fails, naming the key."""
    rest = [c for c in lookup.columns if c not in keys]
    grouped = lookup.groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows"), *[F.first(c).alias(c) for c in rest])
    message = F.concat(F.lit("several lookup rows have the key "), F.to_json(F.struct(*keys)))
    single = F.when(F.col("__rows") == 1, F.lit(True)).otherwise(F.raise_error(message).cast("boolean"))
    return grouped.where(single).drop("__rows")


def lookup_join(
    fact: DataFrame,
    lookup: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    take: Sequence[str] | Mapping[str, str],
    *,
    null_safe: bool = True,
    how: str = "left",
    on_duplicate: str = "copy",
) -> DataFrame:
    """Add ``take`` columns of ``lookup`` to every ``fact`` row whose key matches.

    ``on`` maps fact key columns to lookup key columns (or lists shared names); ``take`` lists
    lookup columns to add, or maps them to new names. NULL keys match each other when
    ``null_safe``. A key held by several lookup rows multiplies the fact row, as a relational
    join does, or fails the job with ``on_duplicate='error'``; an unmatched row keeps NULLs under
    ``how='left'``.
    """
    pairs = _pairs(on)
    keys = [f"__lk{i}" for i in range(len(pairs))]
    right = lookup.select(
        *[F.col(f"`{dk}`").alias(k) for (_, dk), k in zip(pairs, keys)],
        *[F.col(f"`{src}`").alias(dst) for src, dst in _pairs(take)],
    )
    if on_duplicate == "error":
        right = _unique(right, keys)
    elif on_duplicate != "copy":
        raise ValueError(f"on_duplicate is 'copy' or 'error', not {on_duplicate!r}")
    conditions = [
        (F.col(f"`{fk}`").eqNullSafe(F.col(k)) if null_safe else F.col(f"`{fk}`") == F.col(k))
        for (fk, _), k in zip(pairs, keys)
    ]
    return fact.join(right, reduce(lambda a, b: a & b, conditions), how).drop(*keys)


def member_counts(dim: DataFrame, key: str) -> DataFrame:
    """Number of dimension members per key value (NULL being one value)."""
    return dim.groupBy(f"`{key}`").agg(F.count(F.lit(1)).alias("__members"))


def fan_out(
    fact: DataFrame,
    dims: Sequence[tuple[DataFrame, str, str]],
    *,
    on_duplicate: str = "copy",
) -> DataFrame:
    """Copy each fact row once per combination of matching members of each dimension.

    ``dims`` holds ``(dimension, fact_key, dim_key)``. This is the row multiplication of a chain
    of null-safe left joins that add no column, computed from per-key member counts: each count
    table is one row per key, so the joins never multiply rows themselves, and a single
    ``explode`` produces the copies. A dimension with no matching member counts once.
    With ``on_duplicate='error'`` a key with several members fails the job instead.
    """
    out = fact
    count_cols = []
    for i, (dim, fact_key, dim_key) in enumerate(dims):
        name = f"__n{i}"
        counts = member_counts(dim, dim_key).withColumnRenamed("__members", name)
        if on_duplicate == "error":
            counts = _unique(dim.select(dim_key), [dim_key]).withColumn(name, F.lit(1))
        out = lookup_join(out, counts, {fact_key: dim_key}, [name])
        count_cols.append(F.coalesce(F.col(name), F.lit(1)))
    if not count_cols:
        return fact
    copies = reduce(lambda a, b: a * b, count_cols)
    out = out.withColumn("__copy", F.explode(F.sequence(F.lit(1), copies.cast("int"))))
    return out.drop("__copy", *[f"__n{i}" for i in range(len(dims))])
