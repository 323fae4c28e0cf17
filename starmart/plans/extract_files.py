"""Whole delivered extract files, with line breaks inside quoted cells, to typed regional rows.

A file arrives as one text. Its records are cut by a regular expression that lets a quoted field run
on over line breaks, so a file needs no other row to be read, and files spread over all tasks. Files
that lack a column are rejected with its name, and records with too many fields are set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import trim_space
from starmart.plans.landed import LANDED_COLUMNS, LANDED_TYPES, SEPARATOR
from starmart.sources.delimited import fields_by_name, first_record, split_fields, split_records, unquote
from starmart.sources.tables import type_text_columns


def with_headers(files: DataFrame) -> DataFrame:
    """``file_id``, ``file_name``, ``body``, the trimmed ``header`` names and the ``missing`` columns."""
    names = F.transform(split_fields(first_record("body", SEPARATOR), SEPARATOR), lambda f: trim_space(unquote(f)))
    headed = files.select("file_id", "file_name", "body", names.alias("header"))
    return headed.withColumn("missing", F.array_except(F.array(*map(F.lit, LANDED_COLUMNS)), "header"))


def rejected(headed: DataFrame) -> DataFrame:
    """Files whose header lacks columns, with the names of those."""
    return headed.where(F.size("missing") > 0).select("file_id", "file_name", "missing")


def records(headed: DataFrame) -> DataFrame:
    """Every record after the header of the other files: its number from 1, text and fields."""
    accepted = headed.where(F.size("missing") == 0)
    numbered = accepted.select("file_id", "header", F.posexplode(split_records("body", SEPARATOR)).alias("record_no", "record"))
    return numbered.where("record_no > 0").select(
        "file_id", F.col("record_no").cast("bigint").alias("record_no"), "record", "header", split_fields("record", SEPARATOR).alias("fields")
    )


def skipped(cut: DataFrame) -> DataFrame:
    """Records with more fields than their header, as delivered."""
    sizes = [F.size("fields").alias("n_fields"), F.size("header").alias("header_fields")]
    return cut.where(F.size("fields") > F.size("header")).select("file_id", "record_no", "record", *sizes)


def typed(cut: DataFrame) -> DataFrame:
    """The other records as the fourteen regional columns; short ones are padded with NULL."""
    kept = cut.where(F.size("fields") <= F.size("header"))
    return type_text_columns(fields_by_name(kept, LANDED_COLUMNS, keep=("file_id", "record_no")), LANDED_TYPES)
