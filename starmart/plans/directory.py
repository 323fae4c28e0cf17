"""University directory: service responses to a flat table with serial ids, and its export.

Each landed response body is one JSON array of university records. Records are flattened to six
text columns (missing text becomes '', a list becomes its ', '-joined text), given gap-free
1-based ids in response order, stored with the joined lists wrapped into one-element lists, and
exported as comma-separated text with the lists rendered as JSON. No missing-value tokens apply
on this path: the country code 'NA' (Namibia) stays 'NA'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.arrays import array_to_text, join_array, list_or_empty, text_or_empty, wrap_array
from starmart.operators.keys import serial_ids
from starmart.sources.json_records import explode_records

TEXT_FIELDS: tuple[str, ...] = ("country", "alpha_two_code", "name", "state_province")
LIST_FIELDS: tuple[str, ...] = ("domains", "web_pages")
EXPORT_COLUMNS: tuple[str, ...] = TEXT_FIELDS + LIST_FIELDS

# One record of a response, as the service names its keys.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("alpha_two_code", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("state-province", T.StringType()),
        T.StructField("domains", T.ArrayType(T.StringType())),
        T.StructField("web_pages", T.ArrayType(T.StringType())),
    ]
)

FLAT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in EXPORT_COLUMNS])
# The hand-off between the steps: where each record comes from, and the six keys with every value as text.
PLACE_SCHEMA = T.StructType([T.StructField("payload_id", T.LongType()), T.StructField("record_no", T.IntegerType())])
FLAT_FILE_SCHEMA = T.StructType([*PLACE_SCHEMA.fields, *FLAT_SCHEMA.fields])
HANDOFF_SCHEMA = T.StructType([*PLACE_SCHEMA.fields, *[T.StructField(f.name, T.StringType()) for f in RECORD_SCHEMA.fields]])

# Column types of the SQL table (id is the serial key).
SQL_COLUMN_TYPES = (
    "id BIGINT, country VARCHAR(255), alpha_two_code VARCHAR(2), name VARCHAR(255), "
    "state_province VARCHAR(255), domains VARCHAR(32672), web_pages VARCHAR(32672)"
)


def records(payloads: DataFrame) -> DataFrame:
    """One row per array element of every response body, keyed by payload_id and record_no."""
    out = explode_records(payloads, "body", RECORD_SCHEMA, ["payload_id"])
    return out.withColumnRenamed("state-province", "state_province")


DETAILS = ("country", "state_province", *LIST_FIELDS)


def dated_records(responses: DataFrame) -> DataFrame:
    """Flattened records with ``fetched_at``, ``response_id`` and ``record_no``, in whose order later ones replace earlier ones.

    A body is a complete array, or NULL where the response gives no records.
    """
    recs = explode_records(responses, "body", RECORD_SCHEMA, ["response_id", "fetched_at"]).withColumnRenamed("state-province", "state_province")
    return recs.select(
        "response_id", "fetched_at", "record_no", *[text_or_empty(c).alias(c) for c in TEXT_FIELDS], *[join_array(c).alias(c) for c in LIST_FIELDS]
    )


def history(responses: DataFrame) -> DataFrame:
    """One row per university and period in which its details stay the same, from ``valid_from`` until ``valid_to``.

    Records of one moment are combined before they are shuffled: the last one counts. Details that come back
    after a change start a new period, and the newest period has no end.
    """
    university = ("alpha_two_code", "name")
    last = F.max_by(F.struct(*DETAILS), F.struct("response_id", "record_no")).alias("details")
    moments = dated_records(responses).groupBy(*university, "fetched_at").agg(last)
    in_time = Window.partitionBy(*university).orderBy("fetched_at")
    before = F.lag("details").over(in_time)
    changes = moments.withColumn("changed", before.isNull() | (before != F.col("details"))).where("changed")
    periods = changes.withColumn("valid_to", F.lead("fetched_at").over(in_time))
    return periods.select(*university, F.col("fetched_at").alias("valid_from"), "valid_to", *[f"details.{c}" for c in DETAILS])


def register(responses: DataFrame) -> DataFrame:
    """One row per university, ``(alpha_two_code, name)``, with the details of its latest record.

    The latest record has the greatest ``fetched_at``, then ``response_id``, then place in its array. Records are combined before they are shuffled, so a
    university that most responses list costs no more than any other.
    """
    latest = F.max(F.struct("fetched_at", "response_id", "record_no", *DETAILS)).alias("latest")
    seen = [F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"), F.count(F.lit(1)).alias("n_records")]
    grouped = dated_records(responses).groupBy("alpha_two_code", "name").agg(latest, *seen)
    return grouped.select("alpha_two_code", "name", *[f"latest.{c}" for c in DETAILS], "first_seen", "last_seen", "n_records")


def with_defaults(recs: DataFrame) -> DataFrame:
    """'' for missing or null text, an empty list for a missing or null list."""
    return recs.select(
        "payload_id",
        "record_no",
        *[text_or_empty(c).alias(c) for c in TEXT_FIELDS],
        *[list_or_empty(c).alias(c) for c in LIST_FIELDS],
    )


def joined_lists(recs: DataFrame) -> DataFrame:
    """Each record's lists as ', '-joined text ('' when missing, null or empty)."""
    return recs.select("payload_id", "record_no", *[join_array(c).alias(c) for c in LIST_FIELDS])


def wrapped_lists(recs: DataFrame) -> DataFrame:
    """Each record's joined lists wrapped into one-element lists."""
    return recs.select("payload_id", "record_no", *[wrap_array(join_array(c)).alias(c) for c in LIST_FIELDS])


def flatten(recs: DataFrame) -> DataFrame:
    """Six text columns per record, keyed by payload_id and record_no."""
    return recs.select(
        "payload_id",
        "record_no",
        *[text_or_empty(c).alias(c) for c in TEXT_FIELDS],
        *[join_array(c).alias(c) for c in LIST_FIELDS],
    )


def table_rows(flat: DataFrame) -> DataFrame:
    """Rows of the SQL table: 1-based serial ids in response order, one-element lists."""
    numbered = serial_ids(flat, "payload_id", "record_no", "id", start=1)
    return numbered.select("id", *[F.col(c) for c in TEXT_FIELDS], *[wrap_array(c).alias(c) for c in LIST_FIELDS])


def lists_as_text(table: DataFrame, keep: tuple[str, ...] = ("id",)) -> DataFrame:
    """The table's list columns rendered as JSON text, e.g. '["a.example, b.example"]'."""
    return table.select(*keep, *[F.col(c) for c in TEXT_FIELDS if c not in keep],
                        *[array_to_text(c).alias(c) for c in LIST_FIELDS])


def export_rows(table: DataFrame) -> DataFrame:
    """The six exported columns: text as stored, lists as JSON text, no id."""
    return table.select(*[F.col(c) for c in TEXT_FIELDS], *[array_to_text(c).alias(c) for c in LIST_FIELDS])


def json_handoff_rows(flat_text: DataFrame) -> DataFrame:
    """Flattened text rows as all-text records with the service's key names ('state-province') and their place."""
    return flat_text.select(
        *PLACE_SCHEMA.names,
        *[text_or_empty(c).alias("state-province" if c == "state_province" else c) for c in EXPORT_COLUMNS]
    )
