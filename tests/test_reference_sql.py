"""Every query with reference SQL returns the same rows as that SQL run in DuckDB."""

import pytest

import starmart.jobs.analysis as analysis
import starmart.jobs.comparisons as comparisons
import starmart.jobs.energy as energy
import starmart.jobs.reports as reports
import starmart.jobs.steps as steps
from starmart.jobs import reference_sql, reference_sql_names
from tests.compare import assert_same_rows, duckdb_result


def job(name):
    for module in (steps, energy, analysis, comparisons, reports):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, name, folder_name, sf01, odd):
    folder = sf01 if folder_name == "sf0.01" else odd
    df = job(name)(spark, folder)
    cols, expected = duckdb_result(reference_sql(name), folder)
    assert df.columns == cols
    assert_same_rows([tuple(r) for r in df.collect()], expected, name)
