"""Every job that has reference SQL returns exactly the rows the SQL returns."""

import pytest

from starweave import jobs
from starweave.plans import reference_sql as ref
from tests.compare import assert_same_rows, data_dir, duckdb_rows

CASES = sorted(name[:-4].lower() for name in dir(ref) if name.endswith("_SQL"))


@pytest.mark.parametrize("name", CASES)
def test_job_matches_reference_sql(spark, name):
    folder = data_dir("sf0.001")
    df = getattr(jobs, name)(spark, folder)
    cols, want = duckdb_rows(getattr(ref, name.upper() + "_SQL"), folder)
    assert df.columns == cols
    assert_same_rows(df.collect(), want, name)
