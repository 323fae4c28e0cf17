"""JDBC sink and source: append with ids that continue across runs, and id-range parallel reads."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def max_id(spark: SparkSession, url: str, table: str, id_col: str, properties: Mapping[str, str]) -> int:
    """Largest id already in ``table``; 0 when the table is absent or empty."""
    try:
        row = spark.read.jdbc(url, f"(SELECT MAX({id_col}) AS m FROM {table}) last_id", properties=dict(properties)).first()
    except Exception as exc:
        if "not exist" not in str(exc).lower() and "not found" not in str(exc).lower():
            raise
        return 0
    return int(row["m"] or 0)


def jdbc_append(
    df: DataFrame,
    url: str,
    table: str,
    *,
    column_types: str,
    properties: Mapping[str, str],
    id_col: str = "id",
    batch_size: int = 10_000,
) -> int:
    """Append ``df`` (which carries ids from 1) to ``table``, shifting its ids past the existing ones.

    The table is created with ``column_types`` when absent. Each partition is inserted in one
    transaction of batched statements. Returns the shift applied to the ids.
    """
    shift = max_id(df.sparkSession, url, table, id_col, properties)
    out = df.withColumn(id_col, F.col(id_col) + F.lit(shift))
    (
        out.write.mode("append")
        .option("createTableColumnTypes", column_types)
        .option("batchsize", str(batch_size))
        .option("isolationLevel", "READ_COMMITTED")
        .jdbc(url, table, properties=dict(properties))
    )
    return shift


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    columns: Sequence[str],
    *,
    properties: Mapping[str, str],
    id_col: str = "id",
    num_partitions: int = 8,
) -> DataFrame:
    """Read ``columns`` of ``table`` in ``num_partitions`` parallel ranges of ``id_col``."""
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({id_col}) AS lo, MAX({id_col}) AS hi FROM {table}) id_range", properties=dict(properties)
    ).first()
    lo, hi = int(bounds["lo"] or 0), int(bounds["hi"] or 0)
    df = spark.read.jdbc(
        url,
        table,
        column=id_col,
        lowerBound=lo,
        upperBound=hi + 1,
        numPartitions=max(1, num_partitions),
        properties=dict(properties),
    )
    return df.select(*columns)
