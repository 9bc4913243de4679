"""Jobs on a copy of the tables with nulls, repeated rows and repeated keys.

Every job either returns exactly what its reference SQL returns, or fails for a reason its
rules give: an order time it needs is null or unreadable (``created_at``), or a day it
needs has no rate.
"""

import pytest

from starweave import jobs
from starweave.plans import reference_sql as ref
from tests.compare import assert_same_rows, data_dir, duckdb_rows

CASES = sorted(name[:-4].lower() for name in dir(ref) if name.endswith("_SQL"))


@pytest.mark.parametrize("name", CASES)
def test_job_on_odd_rows(spark, name):
    folder = data_dir("odd")
    try:
        rows = getattr(jobs, name)(spark, folder).collect()
    except Exception as exc:
        assert "created_at" in str(exc) or " rate " in str(exc) or "no quote" in str(exc), \
            f"{name}: {str(exc)[:300]}"
        return
    cols, want = duckdb_rows(getattr(ref, name.upper() + "_SQL"), folder)
    assert_same_rows(rows, want, name)
