"""Column functions for dirty text: missing tokens, number coercion, padding, recoding.

Every function takes and returns a ``Column`` built from Spark's built-in expressions, so it
compiles into whole-stage code and never leaves the JVM. None depends on session settings:
they behave the same with ANSI mode on or off.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.columns import as_column

# Cell texts that a delimited-file reader treats as "no value" by default. They are compared
# exactly and case-sensitively; the empty string is one of them.
MISSING_TOKENS: tuple[str, ...] = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "None",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Surrounding white space in the Unicode sense (tabs, no-break spaces and the like included).
_WS = r"(?U)\s*"
# A plain decimal number: optional sign, digits, optional fraction.
_DECIMAL = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)"
PLAIN_DECIMAL = rf"^{_WS}{_DECIMAL}{_WS}$"
# A plain decimal; group 1 is the sign and the digits before the decimal mark, of which there may be none.
INTEGER_PART = rf"^{_WS}([+-]?\d*)(?:\.\d*)?{_WS}$"
# A plain decimal whose fraction is absent or all zeros; group 1 is the signed integer part.
WHOLE_DECIMAL = rf"^{_WS}([+-]?\d+)(?:\.0*)?{_WS}$"
# A plain decimal with an optional exponent and '.' as the decimal mark.
FLOAT_TEXT = rf"^{_WS}{_DECIMAL}(?:[eE][+-]?\d+)?{_WS}$"


def null_if_missing(col: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """NULL where the text equals one of ``tokens`` exactly; other text is kept as is."""
    c = as_column(col)
    return F.when(~c.isin(*tokens), c)


def is_missing(col: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """True where the text is NULL or equals a missing token."""
    c = as_column(col)
    return c.isNull() | c.isin(*tokens)


def trim_space(col: Column | str) -> Column:
    """Remove leading and trailing white space (Unicode-aware), nothing else."""
    return F.regexp_replace(as_column(col), r"(?U)^\s+|\s+$", "")


def coerce_int_lenient(col: Column | str, default: int | None = 0) -> Column:
    """Text to bigint, truncating fractions toward zero; junk, missing tokens and NULL give ``default``.

    Only plain decimal numbers count as numbers, so hexadecimal-looking or suffixed text such as
    ``'2D'`` or ``'2F'`` (which a double cast would accept) falls back to the default.
    """
    c = null_if_missing(col)
    digits = F.regexp_extract(c, INTEGER_PART, 1)
    number = F.when(c.rlike(PLAIN_DECIMAL), F.when(digits.isin("", "+", "-"), 0).otherwise(digits.try_cast("bigint")))
    if default is None:
        return number
    return F.coalesce(number, F.lit(default).cast("bigint"))


def coerce_int_strict(col: Column | str) -> Column:
    """Text to bigint only for whole numbers ('12', '12.0', ' 12'); anything else gives NULL."""
    c = null_if_missing(col)
    return F.when(c.rlike(WHOLE_DECIMAL), F.regexp_extract(c, WHOLE_DECIMAL, 1).try_cast("bigint"))


def coerce_double(col: Column | str) -> Column:
    """Text to double for plain decimals with an optional exponent; a decimal comma or junk gives NULL."""
    c = null_if_missing(col)
    return F.when(c.rlike(FLOAT_TEXT), trim_space(c).try_cast("double"))


def zero_pad(col: Column | str, width: int = 2) -> Column:
    """Left-pad with '0' up to ``width`` characters; longer text is never cut; NULL stays NULL."""
    c = as_column(col)
    return F.lpad(c, F.greatest(F.lit(width), F.length(c)), "0")


def replace_whole(col: Column | str, mapping: Mapping[str, str]) -> Column:
    """Whole-value recode: a cell equal to a key becomes its value; anything else is unchanged."""
    c = as_column(col)
    out = c
    for old, new in mapping.items():
        out = F.when(c == F.lit(old), F.lit(new)).otherwise(out)
    return out


def map_codes(col: Column | str, mapping: Mapping[str, int], default: int = -1) -> Column:
    """Exact-match coding of a text column to bigint codes; unmatched text and NULL get ``default``."""
    c = as_column(col)
    out = F.lit(default).cast("bigint")
    for text, code in reversed(list(mapping.items())):
        out = F.when(c == F.lit(text), F.lit(code).cast("bigint")).otherwise(out)
    return out


def cast_to_string(col: Column | str) -> Column:
    """A code column as text: integers in plain decimal, NULL stays NULL (never the text 'nan')."""
    return as_column(col).cast("string")
