"""Streaming jobs: any split into batches, late rows and restarts give the batch result."""

import pandas as pd

from starmart.jobs import energy
from starmart.plans import energy as E
from starmart.sources.tables import stream_table
from starmart.streaming import gas, landed as landed_stream
from tests.compare import assert_same_rows

LINE_COLUMNS = {"line_id": "bigint", "file_name": "string", "line_no": "bigint", "line": "string"}


def split_into_files(source, table, folder, chunks, order):
    """Write ``table`` under ``folder`` as ``chunks`` files, rows shuffled by ``order``."""
    df = pd.read_parquet(f"{source}/{table}.parquet").sample(frac=1.0, random_state=order).reset_index(drop=True)
    size = -(-len(df) // chunks)
    paths = []
    for i in range(chunks):
        part = df.iloc[i * size : (i + 1) * size]
        path = folder / f"{table}_{i:03d}.parquet"
        part.to_parquet(path)
        paths.append(path)
    return paths


def run_landed(spark, incoming, out, checkpoint):
    lines = stream_table(spark, str(incoming.parent), "landed_lines", LINE_COLUMNS, max_files_per_trigger=1)
    landed_stream.start_landed_stage(lines, str(out), str(checkpoint)).awaitTermination()


def test_gas_stream_late_rows_and_restart(spark, odd, tmp_path):
    staging = tmp_path / "staging"
    staging.mkdir()
    paths = split_into_files(odd, "gas_month_dept", staging, 5, order=3)
    incoming = tmp_path / "incoming" / "gas_month_dept.parquet"
    incoming.mkdir(parents=True)

    def run():
        monthly = stream_table(spark, str(incoming.parent), "gas_month_dept", E.GAS_MONTH_DEPT, max_files_per_trigger=2)
        gas.start_gas_yearly(monthly, str(tmp_path / "out"), str(tmp_path / "ck")).awaitTermination()

    for p in paths[:2]:
        p.rename(incoming / p.name)
    run()
    for p in paths[2:]:
        p.rename(incoming / p.name)
    run()
    expected = energy.gas_yearly(spark, odd).collect()
    assert_same_rows(gas.current_yearly(spark, str(tmp_path / "out")).collect(), expected, "gas_yearly_stream")
