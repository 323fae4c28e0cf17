"""Grouped statistics with the NULL rules of the sources' analysts.

Statistics skip missing values, NaN included, and groups with a NULL key are dropped. All
aggregates are algebraic (count, sum, min, max, mean), so Spark combines them map-side before
the shuffle, and a hot group costs one partial row per task, not one task for the group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.numeric import nan_to_null

_STATS = {"avg": F.avg, "mean": F.avg, "min": F.min, "max": F.max, "sum": F.sum, "count": F.count}


def group_stats(
    df: DataFrame,
    keys: Sequence[str],
    stats: Mapping[str, tuple[str, str]],
    *,
    drop_null_keys: bool = True,
    row_count: str | None = None,
) -> DataFrame:
    """Named statistics per group: ``stats`` maps an output name to ``(column, function)``.

    ``function`` is one of avg, mean, min, max, sum, count. NaN counts as missing. With
    ``drop_null_keys``, rows whose key has a NULL part are left out; ``row_count`` adds the
    number of rows of each group under that name.
    """
    if drop_null_keys:
        df = df.dropna(subset=list(keys))
    aggs: list[Column] = []
    if row_count:
        aggs.append(F.count(F.lit(1)).alias(row_count))
    for name, (column, fn) in stats.items():
        aggs.append(_STATS[fn](nan_to_null(F.col(column).cast("double")) if fn != "count" else F.col(column)).alias(name))
    return df.groupBy(*keys).agg(*aggs)
