"""A key of its own for every row, for work that tells rows apart by id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import fresh_dir

KEY = "__row"


def with_own_keys(docs: DataFrame, id_col: str) -> tuple[DataFrame, str]:
    """``docs`` and the name of a column that holds a different whole number in each row.

    That is ``id_col`` if its numbers already differ and none is NULL. Otherwise the rows are written once
    with a number that rises with the id, NULL first; rows with one id stand in the order of a hash.
    """
    rows, ids = docs.agg(F.count(F.lit(1)), F.count_distinct(F.col(f"`{id_col}`"))).first()
    if rows == ids:
        return docs, id_col
    spark = docs.sparkSession
    order = [F.asc_nulls_first(f"`{id_col}`"), F.xxhash64(*[F.col(f"`{c}`").cast("string") for c in docs.columns if c != id_col] or [F.lit(0)])]
    numbered = docs.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(KEY, F.monotonically_increasing_id())
    path = f"{fresh_dir(spark, 'row-keys')}/rows"
    numbered.write.parquet(path)
    return spark.read.schema(numbered.schema).parquet(path), KEY
