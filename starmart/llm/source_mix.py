"""Mixing sources to target weights by Sainte-Laguë apportionment, in DataFrame operations only.

Each source's target is divided among its shards, and every shard is cut into blocks of equal
length in words. The number of blocks of the whole mix is fixed first. They go one by one to the shard
with the highest quotient c / (2s + 1), where c is its claim and s the blocks it has; that is the same as
rounding all claims after multiplying them by one factor, the one at which the quotas add up to that number.
The factor is found by trying many at once over the table of shards, so no quotients are ranked in one place.
Where equal quotients compete for the last blocks, a seeded number of each shard decides. The quota is then
taken from the shard's documents, which stand in a seeded order, starting at a seeded block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import fresh_dir

#: Words of a block, and of a shard: one task puts the documents of a shard in order.
BLOCK_WORDS = 32
SHARD_WORDS = 200_000
#: Shards draw a number below this one.
NUMBERS = 1 << 48


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, repeats: float) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, source_size)``, one row per source.

    Sources in code point order, NULL last, take ``weights`` in turn and together get ``share``
    times all words. None gets more than ``repeats`` times its own; what it can't take goes to the
    others by weight. In order of size per weight the full sources come first, and the level that
    the first source below its limit would get is that of all others.
    """
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weighted = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int")))
    limited = weighted.withColumn("most", F.lit(float(repeats)) * F.col("source_size"))
    everything = Window.partitionBy()
    by_fullness = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    before, rest = by_fullness.rowsBetween(Window.unboundedPreceding, -1), by_fullness.rowsBetween(0, Window.unboundedFollowing)
    left = F.lit(float(share)) * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    levels = limited.withColumn("level", left / F.sum("weight").over(rest))
    open_level = F.when(F.col("level") * F.col("weight") < F.col("most"), F.col("level"))
    shared = levels.withColumn("shared", F.max(open_level).over(everything))
    return shared.select("source", "source_size", F.least("most", F.coalesce(F.col("shared") * F.col("weight"), F.col("most"))).alias("target"))


@dataclass(frozen=True)
class Apportionment:
    """Quotas of shards: claims times ``factor``, rounded, and one block more for those that reach it by
    ``next_factor`` and whose seeded number is below ``drawn``."""

    factor: float
    next_factor: float
    drawn: int

    def quota(self, claim: Column, most: Column, number: Column) -> Column:
        sure = _rounded(claim, most, self.factor)
        return sure + F.when(number < F.lit(self.drawn), F.least(F.lit(1), _rounded(claim, most, self.next_factor) - sure)).otherwise(0)


def _rounded(claim: Column, most: Column, factor: float) -> Column:
    return F.least(most, F.floor(claim * F.lit(factor) + 0.5))


def _narrowed(shards: DataFrame, blocks: Callable[[float], Column], low: float, high: float, total: int, least: float) -> tuple[float, float, int]:
    """The closest ``low`` and ``high`` with at most and more than ``total`` blocks in all, and those at ``low``."""
    reached = 0
    while high - low > least and reached < total:
        marks = [low + (high - low) * i / 32 for i in range(1, 32)]
        sums = shards.agg(*[F.coalesce(F.sum(blocks(mark)), F.lit(0)).cast("bigint") for mark in marks]).first()
        fits = [(n, mark) for n, mark in zip(sums, marks) if n <= total]
        high = min([mark for n, mark in zip(sums, marks) if n > total], default=high)
        reached, low = max(fits, default=(reached, low))
    return low, high, reached


def apportion(shards: DataFrame) -> Apportionment:
    """Apportion as many blocks as the claims of ``shards(claim, most, number)`` add up to, ``most`` to each at most.

    Only sums over all shards reach Spark's driver.
    """
    total = round(shards.agg(F.sum("claim")).first()[0] or 0)
    claim, most, number = map(F.col, ("claim", "most", "number"))
    factor = lambda place: place / (1 - place)  # all factors from 0 on, for places from 0 to 1
    low, high, reached = _narrowed(shards, lambda place: _rounded(claim, most, factor(place)), 0.0, 1 - 2**-40, total, 2**-46)
    if reached == total:
        return Apportionment(factor(low), factor(low), 0)
    tied = shards.where(_rounded(claim, most, factor(high)) > _rounded(claim, most, factor(low)))
    _, drawn, _ = _narrowed(tied, lambda mark: (number < F.lit(int(mark))).cast("bigint"), 0, NUMBERS, total - reached, 1)
    return Apportionment(factor(low), factor(high), int(drawn))


def mix_sources(
    docs: DataFrame,
    *,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    repeats: int = 2,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    into: str = "mix",
) -> DataFrame:
    """``docs`` with a struct column ``into``: ``size``, ``source_size``, ``target`` and ``taken``.

    ``size`` is the document's number of words and ``taken`` how many the mix takes from it, repeats
    counted, never more than ``repeats`` times its size. The same rows and seed always give the
    same mix, however they are stored. All columns of ``docs`` are kept (one named ``into`` is
    replaced). NULL sources are one source, texts without words take part with size 0, equal rows
    count separately, and an empty table gives an empty result.
    """
    kept = [c for c in docs.columns if c != into]
    col = lambda name: F.col(f"`{name}`")
    spark, path = docs.sparkSession, fresh_dir(docs.sparkSession, "source-mix")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{path}/{name}")

    sized = docs.select(*map(col, kept), word_count(col(text_col)).alias("__size"), F.xxhash64(col(id_col), F.lit(seed)).alias("__dealt"))
    # What quotas depend on, without texts.
    rows = stored(sized.select(col(source_col).alias("source"), "__size", "__dealt"), "rows")
    sizes = rows.groupBy("source").agg(F.sum("__size").alias("source_size"))
    targets = source_targets(sizes, weights, share, repeats).select(
        F.col("source").alias("__source"), F.col("source_size").alias("__source_size"), F.col("target").alias("__target")
    )
    targets = stored(targets, "targets")
    into_shard = F.pmod(F.col("__dealt"), F.greatest(F.lit(1), F.ceil(F.col("__source_size") / SHARD_WORDS)))

    words, size, end = F.col("__words"), F.col("__size"), F.col("__end")
    blocks = F.greatest(F.lit(1), F.round(words / BLOCK_WORDS)).cast("bigint")
    claim = F.when(words > 0, F.col("__target") / F.col("__source_size") * blocks).otherwise(0.0)
    number = F.pmod(F.xxhash64(F.lit(seed + 3), F.col("__source"), F.col("__shard")), F.lit(NUMBERS))
    of_source = rows.join(targets, F.col("source").eqNullSafe(F.col("__source"))).withColumn("__shard", into_shard)
    shards = of_source.groupBy("__source", "__source_size", "__target", "__shard").agg(F.sum("__size").alias("__words"))
    quotas = apportion(stored(shards.select(claim.alias("claim"), (blocks * repeats).alias("most"), number.alias("number")), "shards"))

    dealt = sized.join(targets, col(source_col).eqNullSafe(F.col("__source"))).withColumn("__shard", into_shard)
    shard = Window.partitionBy("__source", "__shard")
    in_order = shard.orderBy(F.xxhash64(F.lit(seed + 1), col(id_col)), col(id_col), "__size").rowsBetween(Window.unboundedPreceding, 0)
    placed = dealt.withColumn("__end", F.sum("__size").over(in_order)).withColumn("__words", F.sum("__size").over(shard))

    quoted = placed.withColumn("__blocks", blocks).withColumn("__quota", quotas.quota(claim, blocks * repeats, number))
    count, quota = F.col("__blocks"), F.col("__quota")
    first = F.pmod(F.xxhash64(F.lit(seed + 2), F.col("__source"), F.col("__shard")), count)
    edge = lambda block: F.floor(block * words / count)
    ranged = quoted.withColumn("__from", edge(first)).withColumn("__to", edge(first + quota % count))
    # The blocks after the last are the first ones again, so each document also stands one shard further on.
    within = lambda shift: F.greatest(F.lit(0), F.least(end + shift, F.col("__to")) - F.greatest(end - size + shift, F.col("__from")))
    taken = F.floor(quota / count) * size + within(F.lit(0)) + within(words)
    mix = F.struct(size.alias("size"), F.col("__source_size").alias("source_size"), F.col("__target").alias("target"), taken.cast("bigint").alias("taken"))
    return ranged.select(*map(col, kept), mix.alias(into))
