"""University directory jobs over ``university_payloads`` and ``directory_responses`` (one row per service response).

The SQL table of the directory is kept either in a JDBC database, when a URL is given, or as
a Parquet table in the work folder with the same columns, so that the job runs where no
database is reachable.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.arrays import text_or_empty
from starmart.plans import directory as D
from starmart.session import fresh_dir
from starmart.sources.delimited import read_csv, write_csv
from starmart.sources.jdbc import jdbc_append, jdbc_scan
from starmart.sources.json_records import is_json_array, read_json_lines, write_json_lines
from starmart.sources.tables import read_table


def _records(spark: SparkSession, root: str) -> DataFrame:
    return D.records(read_table(spark, root, "university_payloads").select("payload_id", "body"))


def json_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every record of every response with the declared schema."""
    return _records(spark, root)


def json_fields(spark: SparkSession, root: str) -> DataFrame:
    """Records with '' for missing text and [] for missing lists."""
    return D.with_defaults(_records(spark, root))


def join_array(spark: SparkSession, root: str) -> DataFrame:
    """Each record's domain and web-page lists as comma-joined text."""
    return D.joined_lists(_records(spark, root))


def wrap_array(spark: SparkSession, root: str) -> DataFrame:
    """Each record's joined lists wrapped into one-element lists."""
    return D.wrapped_lists(_records(spark, root))


def directory_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Records flattened to six text columns."""
    return D.flatten(_records(spark, root))


def directory_table(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the SQL table: serial ids, renamed province, one-element lists."""
    return D.table_rows(D.flatten(_records(spark, root)))


def array_to_text(spark: SparkSession, root: str) -> DataFrame:
    """The table's list columns as JSON text, keyed by id."""
    return D.table_rows(D.flatten(_records(spark, root))).select(
        "id", *[F.to_json(c).alias(c) for c in D.LIST_FIELDS]
    )


def flat_to_json_lines(spark: SparkSession, flat: DataFrame, folder: str) -> DataFrame:
    """Write the flattened rows as text, convert that file to JSON lines, and read them back.

    Rows keep ``payload_id`` and ``record_no``, so what follows needs nothing but the hand-off.
    """
    write_csv(flat.select(*D.FLAT_FILE_SCHEMA.names), f"{folder}/flat_csv")
    text_rows = read_csv(spark, f"{folder}/flat_csv", D.FLAT_FILE_SCHEMA)
    write_json_lines(D.json_handoff_rows(text_rows), f"{folder}/records_json")
    back = read_json_lines(spark, f"{folder}/records_json", D.HANDOFF_SCHEMA).withColumnRenamed("state-province", "state_province")
    return back.select(*D.PLACE_SCHEMA.names, *[text_or_empty(c).alias(c) for c in D.EXPORT_COLUMNS])


def csv_to_json(spark: SparkSession, root: str) -> DataFrame:
    """Flattened directory rows through a text file into all-text JSON records, read back."""
    return flat_to_json_lines(spark, D.flatten(_records(spark, root)), fresh_dir(spark, "directory")).select(*D.EXPORT_COLUMNS)


def store_table(
    spark: SparkSession,
    table: DataFrame,
    folder: str,
    jdbc_url: str | None = None,
    jdbc_properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Append the table rows to the SQL table (or its Parquet stand-in) and read the six columns back."""
    if jdbc_url:
        rows = D.lists_as_text(table)
        jdbc_append(rows, jdbc_url, "university_table", column_types=D.SQL_COLUMN_TYPES, properties=jdbc_properties or {})
        return jdbc_scan(spark, jdbc_url, "university_table", list(D.EXPORT_COLUMNS), properties=jdbc_properties or {})
    path = f"{folder}/university_table"
    table.write.mode("errorifexists").parquet(path)
    return D.lists_as_text(spark.read.parquet(path), keep=()).select(*D.EXPORT_COLUMNS)


def export_table(spark: SparkSession, rows: DataFrame, folder: str) -> DataFrame:
    """Write the six columns with a header and return the file read back as text."""
    write_csv(rows.select(*D.EXPORT_COLUMNS), f"{folder}/export")
    back = read_csv(spark, f"{folder}/export", D.FLAT_SCHEMA)
    return back.select(*[text_or_empty(c).alias(c) for c in D.EXPORT_COLUMNS])


def directory_export(spark: SparkSession, root: str) -> DataFrame:
    """The directory table exported as a six-column comma-separated file, read back."""
    folder = fresh_dir(spark, "directory")
    table = D.table_rows(D.flatten(_records(spark, root)))
    return export_table(spark, store_table(spark, table, folder), folder)


def university_directory(
    spark: SparkSession,
    root: str,
    jdbc_url: str | None = None,
    jdbc_properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Whole directory job: flatten responses, hand them on as JSON lines, load the table from those, export it.

    Responses are parsed once; every later step reads the files of the one before.
    """
    folder = fresh_dir(spark, "directory")
    table = D.table_rows(flat_to_json_lines(spark, D.flatten(_records(spark, root)), folder))
    stored = store_table(spark, table, folder, jdbc_url, jdbc_properties)
    return export_table(spark, stored, folder)


def set_failed_aside(responses: DataFrame, folder: str) -> DataFrame:
    """``responses`` with NULL bodies where one is no complete JSON array; those are written to
    ``<folder>/failed`` as they came."""
    valid = is_json_array("body")
    responses.where(~valid).write.parquet(f"{folder}/failed")
    # Spark may parse records before it applies a filter, so a failed body is blanked, not filtered out.
    return responses.withColumn("body", F.when(valid, F.col("body")))


def keep_register(responses: DataFrame, folder: str) -> DataFrame:
    """Current entry of every university; failed responses are set aside (:func:`set_failed_aside`)."""
    return D.register(set_failed_aside(responses, folder))


def university_register(spark: SparkSession, root: str) -> DataFrame:
    """One current entry per university from all directory responses, failed ones set aside."""
    return keep_register(read_table(spark, root, "directory_responses"), fresh_dir(spark, "register"))


def university_history(spark: SparkSession, root: str) -> DataFrame:
    """The details of every university over time, from all directory responses."""
    return D.history(set_failed_aside(read_table(spark, root, "directory_responses"), fresh_dir(spark, "history")))
