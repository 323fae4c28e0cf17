"""Typed reads of source tables by column name.

A source is declared as an ordered mapping of column names to Spark SQL types. Columns are
found by name (their order in the file does not matter), every declared column must exist, and
only declared columns are read, so the scan prunes the rest.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import coerce_double, coerce_int_strict, null_if_missing
from starmart.operators.columns import require_columns, trim_headers


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: one Parquet file or folder per table."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` as it is stored."""
    return spark.read.parquet(table_path(root, name))


def stream_table(
    spark: SparkSession,
    root: str,
    name: str,
    columns: Mapping[str, str],
    *,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream table ``name`` under ``root``: the files that land in its folder, or its single file."""
    ddl = ", ".join(f"`{c}` {t}" for c, t in columns.items())
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    folder = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory()
    reader = spark.readStream.schema(ddl)
    if not folder:  # Spark streams folders only
        reader = reader.option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path(root, name) if folder else root)


def read_declared(
    spark: SparkSession,
    root: str,
    name: str,
    columns: Mapping[str, str],
    *,
    strip_names: bool = False,
) -> DataFrame:
    """Read the declared ``columns`` of table ``name``, cast to their declared types.

    Fails up front, naming them, when declared columns are absent. With ``strip_names`` the
    stored column names are matched after removing surrounding white space.
    """
    df = read_table(spark, root, name)
    if strip_names:
        df = trim_headers(df)
    require_columns(df, columns.keys(), what=f"source {name}")
    return df.select(*[F.col(f"`{c}`").cast(t).alias(c) for c, t in columns.items()])


def type_text_columns(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Type all-text columns by declared type; missing tokens and unparsable text become NULL.

    Integers accept whole plain decimals ('12', '12.0', ' 12'); doubles accept plain decimals
    with an optional exponent and '.' as the decimal mark. Text stays text.
    """
    out = []
    for name in df.columns:
        t = columns.get(name)
        c = F.col(f"`{name}`")
        if t is None:
            out.append(c)
        elif t in ("int", "bigint", "smallint", "tinyint"):
            out.append(coerce_int_strict(c).try_cast(t).alias(name))
        elif t in ("double", "float"):
            out.append(coerce_double(c).cast(t).alias(name))
        elif t == "string":
            out.append(null_if_missing(c).alias(name))
        else:
            out.append(null_if_missing(c).try_cast(t).alias(name))
    return df.select(*out)
