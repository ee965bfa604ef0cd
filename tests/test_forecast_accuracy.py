"""Forecast accuracy, reorder plan and requested series against reference SQL."""

import pytest

from tests.helpers import assert_same_rows, duck
from tillcast.operators import forecast_accuracy as fa
from tillcast.plans import jobs


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_reports_match_reference_sql(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    con = duck(root)
    for job, sql in ((jobs.forecast_accuracy, fa.FORECAST_ACCURACY_SQL), (jobs.reorder_plan, fa.REORDER_PLAN_SQL),
                     (jobs.requested_series, fa.REQUESTED_SERIES_SQL)):
        rows = job(spark, root).collect()
        assert rows
        assert_same_rows(rows, con.execute(sql).fetchall())
