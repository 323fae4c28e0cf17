"""Numeric column functions: NaN clean-up and a division that never fails."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.columns import as_column


def nan_to_null(col: Column | str) -> Column:
    """NULL where a double is NaN; NaN would otherwise win ``max`` and poison ``avg``."""
    c = as_column(col)
    return F.nanvl(c, F.lit(None).cast("double"))


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as double, 0 when the denominator is 0 (even for a NULL numerator).

    NULL propagates otherwise, and the result is never infinite or an error, whatever the
    session's ANSI setting.
    """
    n = nan_to_null(as_column(numerator).cast("double"))
    d = as_column(denominator).cast("double")
    return F.when(d == 0, F.lit(0.0)).otherwise(F.try_divide(n, d))
