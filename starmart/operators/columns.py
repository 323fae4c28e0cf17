"""Projection operators: checked drops and selects, renames, header clean-up, typed fills."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.numeric import nan_to_null
from starmart.functions.text import MISSING_TOKENS, null_if_missing, replace_whole


class MissingColumnsError(ValueError):
    """Raised when a named column is not part of the input."""


def require_columns(df: DataFrame, names: Iterable[str], what: str = "input") -> None:
    """Fail, naming every absent column, before any work is planned on ``df``."""
    present = set(df.columns)
    absent = [n for n in names if n not in present]
    if absent:
        raise MissingColumnsError(f"{what} lacks column(s): {', '.join(absent)}")


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Keep and order columns by name; an absent name is an error."""
    names = list(names)
    require_columns(df, names)
    return df.select(*[F.col(f"`{n}`") for n in names])


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop columns by name, failing on a name that is not a column (Spark would ignore it)."""
    names = list(names)
    require_columns(df, names)
    return df.drop(*names)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename by mapping; an absent source name is an error."""
    require_columns(df, mapping.keys())
    return df.withColumnsRenamed(dict(mapping))


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip surrounding white space from every column name."""
    return df.toDF(*[c.strip() for c in df.columns])


def clean_cells(df: DataFrame, tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """Read missing-value tokens in text columns and NaN in floating columns as NULL."""
    out = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            c = null_if_missing(c, tokens)
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = nan_to_null(c)
        out.append(c.alias(field.name))
    return df.select(*out)


def fill_nulls(df: DataFrame, values: Mapping[str, Any]) -> DataFrame:
    """Replace NULL with a per-column sentinel cast to the column's own type.

    ``DataFrame.fillna`` silently skips a sentinel whose type differs from the column's
    (e.g. -1 for a text code); here ``-1`` fills a text column as the text ``'-1'``.
    """
    require_columns(df, values.keys())
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns(
        {name: F.coalesce(F.col(f"`{name}`"), F.lit(str(v) if isinstance(types[name], T.StringType) else v).cast(types[name]))
         for name, v in values.items()}
    )


def replace_values(df: DataFrame, column: str, mapping: Mapping[str, str]) -> DataFrame:
    """Whole-value recode of one text column."""
    require_columns(df, [column])
    return df.withColumn(column, replace_whole(column, mapping))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Select the named columns, in order, cast to their declared Spark SQL types."""
    require_columns(df, types.keys())
    return df.select(*[F.col(f"`{n}`").cast(t).alias(n) for n, t in types.items()])
