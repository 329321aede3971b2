"""Hourly and residual queries against their SQL specifications in DuckDB."""

from __future__ import annotations

import pytest

from citypulse.operators import intraday_sql as q
from citypulse.plans import intraday_jobs as jobs
from tests.conftest import assert_rows_match, duck_rows, spark_rows

CASES = [
    (jobs.intraday_profile, q.INTRADAY_PROFILE_SQL, ["city_id", "dt", "hour"]),
    (jobs.intraday_shift, q.INTRADAY_SHIFT_SQL, ["city_id", "dt", "rank"]),
    (jobs.intraday_zscores, q.INTRADAY_ZSCORES_SQL, ["city_id", "dt", "hour"]),
    (jobs.residual_signals, q.RESIDUAL_SIGNALS_SQL, ["city_id", "dt"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql, keys):
    base = request.getfixturevalue(folder)
    assert_rows_match(spark_rows(job(spark, base)), duck_rows(base, sql), keys, rel=1e-7,
                      abs_tol=1e-7)
