"""Column functions for string lists: joining, wrapping and rendering as JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.columns import as_column


def join_array(col: Column | str, sep: str = ", ") -> Column:
    """Join list elements with ``sep``; a missing, NULL or empty list gives ''."""
    return F.coalesce(F.array_join(as_column(col), sep), F.lit(""))


def wrap_array(col: Column | str) -> Column:
    """Wrap a text into a one-element list without splitting it."""
    return F.array(as_column(col))


def array_to_text(col: Column | str) -> Column:
    """Render a string list as compact JSON text, e.g. '["a.example, b.example"]'."""
    return F.to_json(as_column(col))


def text_or_empty(col: Column | str) -> Column:
    """'' in place of NULL text."""
    return F.coalesce(as_column(col), F.lit(""))


def list_or_empty(col: Column | str) -> Column:
    """An empty list in place of a NULL list."""
    return F.coalesce(as_column(col), F.array().cast("array<string>"))
