"""Streaming jobs run to completion over what has landed, returning the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import energy as E
from starmart.session import fresh_dir
from starmart.sources.tables import stream_table
from starmart.streaming import gas, landed

LANDED_LINE_COLUMNS = {"line_id": "bigint", "file_name": "string", "line_no": "bigint", "line": "string"}


def landed_lines_stream_stage(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stage every landed line that has arrived under ``root`` and return the staged table."""
    work = fresh_dir(spark, "landed_stream")
    lines = stream_table(spark, root, "landed_lines", LANDED_LINE_COLUMNS, max_files_per_trigger=max_files_per_trigger)
    query = landed.start_landed_stage(lines, f"{work}/out", f"{work}/checkpoint")
    query.awaitTermination()
    return landed.staged_rows(spark, f"{work}/out")


def gas_yearly_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the yearly gas table up to date with every monthly row under ``root`` and return it."""
    work = fresh_dir(spark, "gas_stream")
    monthly = stream_table(spark, root, "gas_month_dept", E.GAS_MONTH_DEPT, max_files_per_trigger=max_files_per_trigger)
    query = gas.start_gas_yearly(monthly, f"{work}/out", f"{work}/checkpoint")
    query.awaitTermination()
    return gas.current_yearly(spark, f"{work}/out")
