"""JSON sources: arrays of records held in a text column, and JSON-lines folders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def explode_records(
    df: DataFrame,
    body: str,
    record: T.StructType,
    keep: Sequence[str],
    position: str = "record_no",
) -> DataFrame:
    """One row per element of the JSON array in ``body``, parsed with the declared ``record`` schema.

    ``position`` is the element's 0-based place in its array. Missing keys and JSON null give
    NULL, extra keys are ignored, and layout (indentation, key order, escapes) never matters. An
    element that is no object gives no record and leaves the others as they are: such an array is
    cut into elements first, and each is parsed alone. A NULL body has no records; one that is no
    complete array fails the job, naming its ``keep`` columns.
    """
    damaged = F.raise_error(F.concat(F.lit("not a complete JSON array: "), F.to_json(F.struct(*keep)))).cast(T.ArrayType(record))
    alone = F.transform(F.from_json(F.col(body), T.ArrayType(T.StringType())), lambda x: F.when(x.startswith("{"), F.from_json(x, record)))
    records = F.coalesce(F.from_json(F.col(body), T.ArrayType(record)), alone, F.when(F.col(body).isNotNull(), damaged))
    parsed = df.select(*[F.col(k) for k in keep], records.alias("__records"))
    exploded = parsed.select(*[F.col(k) for k in keep], F.posexplode("__records").alias(position, "__r")).where("__r is not null")
    return exploded.select(
        *[F.col(k) for k in keep],
        F.col(position).cast("int").alias(position),
        *[F.col(f"__r.`{f.name}`").alias(f.name) for f in record.fields],
    )


def is_json_array(body: Column | str) -> Column:
    """Whether the whole text is one valid JSON array; false for NULL.

    The text is parsed as the only value of an object, so a cut-off array and text after its end
    are both errors. Only syntax counts, not what the elements hold.
    """
    text = F.col(body) if isinstance(body, str) else body
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": "broken"}
    parsed = F.from_json(F.concat(F.lit('{"whole":'), text, F.lit("}")), "whole string, broken string", strict)
    return F.coalesce(text.rlike(r"^\s*\[") & parsed["broken"].isNull() & parsed["whole"].isNotNull(), F.lit(False))


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write one JSON object per line; NULL fields are omitted, so fill them first if needed."""
    df.write.mode(mode).json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a JSON-lines folder with a declared schema."""
    return spark.read.schema(schema).json(path)
