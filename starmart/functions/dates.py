"""Date column functions for the yearly and monthly sources."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.columns import as_column

# 'YYYY', 'YYYY-MM' or 'YYYY-MM-DD'; the only date layouts the sources deliver.
DATE_TEXT = r"^\d{4}(-\d{2}(-\d{2})?)?$"


def parse_date(col: Column | str) -> Column:
    """Text to date: 'YYYY-MM-DD' that day, 'YYYY-MM' its first day, 'YYYY' the first of January.

    NULL gives NULL. Any other text fails the job rather than guessing a date.
    """
    c = as_column(col)
    unknown = F.raise_error(F.concat(F.lit("unrecognised date text: "), c)).cast("date")
    return F.when(c.isNotNull(), F.coalesce(F.when(c.rlike(DATE_TEXT), c.try_cast("date")), unknown))


def year_of(col: Column | str) -> Column:
    """Calendar year of a date-like text column, as int."""
    return F.year(parse_date(col)).cast("int")


def month_of(col: Column | str) -> Column:
    """First day of the month named by a date-like text column."""
    return F.trunc(parse_date(col), "month")
