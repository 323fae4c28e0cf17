"""Column-level functions (``Column -> Column``), all built from Spark's built-in expressions."""

from starmart.functions.arrays import array_to_text, join_array, list_or_empty, text_or_empty, wrap_array
from starmart.functions.dates import month_of, parse_date, year_of
from starmart.functions.numeric import nan_to_null, safe_ratio
from starmart.functions.text import (
    MISSING_TOKENS,
    cast_to_string,
    coerce_double,
    coerce_int_lenient,
    coerce_int_strict,
    is_missing,
    map_codes,
    null_if_missing,
    replace_whole,
    trim_space,
    zero_pad,
)

__all__ = [
    "MISSING_TOKENS",
    "array_to_text",
    "cast_to_string",
    "coerce_double",
    "coerce_int_lenient",
    "coerce_int_strict",
    "is_missing",
    "join_array",
    "list_or_empty",
    "map_codes",
    "month_of",
    "nan_to_null",
    "null_if_missing",
    "parse_date",
    "replace_whole",
    "safe_ratio",
    "text_or_empty",
    "trim_space",
    "wrap_array",
    "year_of",
]
