"""Publishing a named set of tables under a profile root, and auditing what was published.

Layout under ``<root>/<profile>/``::

    <table_name>/run=<run>/part-*.csv     one folder per table and run, comma-separated, header
    _manifest/run=<run>/part-*.json       table_name, n_rows, location and columns of every table of a run

Row counts are observed while each table is written, with no second pass over it. A row whose
every value is NULL in a one-column table is an empty line, which CSV readers skip; the
manifest records how many such lines a table has, so an audit can still check its read-back.

Every table of a run is written before its manifest, and a run becomes the published set
only once its manifest is complete, so readers never see half a set and a stopped run leaves
the previous set in place. Tables are never deleted: the newest complete manifest decides what
is published, so a table that the previous manifest listed and the new one lacks is no longer
part of the set, and folders of other runs or profiles are never touched. Removing superseded
runs is left to the storage's retention policy.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.session import run_id
from starmart.sources.delimited import read_csv, write_csv

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("location", T.StringType()),
        T.StructField("blank_lines", T.LongType()),
        T.StructField("columns", T.StringType()),
    ]
)

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("present", T.BooleanType()),
        T.StructField("n_rows", T.LongType()),
    ]
)


def profile_root(root: str, profile: str) -> str:
    return f"{root.rstrip('/')}/{profile}"


def _count_written(spark: SparkSession, location: str, schema: T.StructType) -> int:
    return read_csv(spark, location, schema).count()


def publish_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    root: str,
    profile: str,
    *,
    run: str | None = None,
    parallelism: int = 4,
) -> DataFrame:
    """Write every table, then the manifest; return the manifest (table_name, n_rows).

    ``n_rows`` is observed while the table is written. Tables are written by a few concurrent
    Spark jobs, which keeps a cluster busy when some of them are small.
    """
    run = run or run_id()
    base = profile_root(root, profile)

    def write_one(item: tuple[str, DataFrame]) -> tuple[str, int, str, int, str]:
        name, df = item
        location = f"{base}/{name}/run={run}"
        seen = Observation(f"written_{name}_{run}")
        all_null = reduce(lambda a, b: a & b, [F.col(f"`{c}`").isNull() for c in df.columns])
        observed = df.observe(
            seen,
            F.count(F.lit(1)).alias("n_rows"),
            F.coalesce(F.sum(F.when(all_null, 1).otherwise(0)), F.lit(0)).alias("all_null"),
        )
        write_csv(observed, location)
        n_rows, all_null_rows = seen.get["n_rows"], seen.get["all_null"]
        return name, n_rows, location, all_null_rows if len(df.columns) == 1 else 0, df.schema.json()

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        rows = list(pool.map(write_one, tables.items()))
    manifest = spark.createDataFrame(rows, MANIFEST_SCHEMA)
    manifest.coalesce(1).write.mode("errorifexists").json(f"{base}/_manifest/run={run}")
    return manifest.select("table_name", "n_rows")


def current_manifest(spark: SparkSession, root: str, profile: str) -> DataFrame:
    """The newest complete manifest of a profile (empty when nothing was published)."""
    path = f"{profile_root(root, profile)}/_manifest"
    try:
        with_run = T.StructType([*MANIFEST_SCHEMA.fields, T.StructField("run", T.StringType())])
        all_runs = spark.read.schema(with_run).json(path)
        latest = all_runs.agg(F.max("run").alias("run")).collect()[0]["run"]
    except Exception as exc:  # no manifest folder yet
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    if latest is None:
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return all_runs.where(F.col("run") == latest).select(*MANIFEST_SCHEMA.fieldNames())


def table_audit(
    spark: SparkSession,
    root: str,
    profile: str,
    expected: Sequence[str],
    *,
    parallelism: int = 4,
) -> DataFrame:
    """One row per expected name: present when the current manifest lists it and it reads back.

    ``n_rows`` is its row count, checked against a full read of its files (NULL when absent). The
    manifest holds the columns that files are read with, so any published root can be audited at any time.
    """
    listed = {r["table_name"]: r for r in current_manifest(spark, root, profile).collect()}

    def check(name: str) -> tuple[str, bool, int | None]:
        entry = listed.get(name)
        if entry is None:
            return name, False, None
        try:
            read = _count_written(spark, entry["location"], T.StructType.fromJson(json.loads(entry["columns"]))) + (entry["blank_lines"] or 0)
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            return name, False, None
        return (name, True, entry["n_rows"]) if read == entry["n_rows"] else (name, False, None)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        rows = list(pool.map(check, expected))
    return spark.createDataFrame(rows, AUDIT_SCHEMA)
