"""Disagreeing days, replayed lines, served forecasts, exports and whole-table replacement."""

import datetime as dt
import decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, duck, sales_frame
from tillcast.operators import reconciliation as rec
from tillcast.plans import forecasting, jobs, report_export, sales_refresh
from tillcast.schemas import FORECAST_REQUESTS, TRANSACTIONS
from tillcast.session import fresh_path
from tillcast.sources import copies, sales_table


class NextUp:
    """Predicts the last quantity plus one."""

    def predict_raw(self, x):
        return np.asarray(x)[:, -1, 0] + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reconciliation_matches_reference_sql(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    assert_same_rows(jobs.sales_reconciliation(spark, root).collect(), duck(root).execute(rec.SALES_RECONCILIATION_SQL).fetchall())


def test_every_issue_is_named_and_a_rollup_settles_all_but_orphans(spark):
    d, money = dt.datetime(2024, 1, 1, 9), decimal.Decimal("2.00")
    lines = spark.createDataFrame([(i, i, 1, 3, money, d) for i in range(1, 5)], TRANSACTIONS)
    held = [(2, 3, "6.00"), (2, 3, "6.00"), (3, 4, "6.00"), (4, 3, "6.00"), (9, 1, "1.00")]
    rows = [(n, p, 1, d.date(), q, decimal.Decimal(r)) for n, (p, q, r) in enumerate(held)]
    sales = spark.createDataFrame(rows, "id long, product_id long, store_id long, sale_date date, total_quantity long, "
                                        "total_revenue decimal(18,2)")
    found = {r.product_id: r.issue for r in rec.sales_reconciliation(lines, sales).collect()}
    assert found == {1: "missing", 2: "repeated", 3: "different", 9: "orphan"}
    path = fresh_path(spark, "sales")
    sales_table.write_sales(spark, sales_table.conform(sales), path)
    sales_refresh.upsert_into(spark, path, sales_refresh.daily_rollup(lines))
    left = rec.sales_reconciliation(lines, sales_table.read_sales(spark, path)).collect()
    assert [(r.product_id, r.issue) for r in left] == [(9, "orphan")]


def test_replays_are_removed_once(spark):
    d, money = dt.datetime(2024, 1, 1, 9), decimal.Decimal("2.00")
    rows = [(5, 7, 3, 2, money, d), (2, 7, 3, 2, money, d), (3, 7, 3, 1, money, d), (4, 8, 3, 1, None, d), (6, 8, 3, 1, None, d),
            (9, 9, 3, 1, money, None)]
    lines, sales = fresh_path(spark, "lines"), fresh_path(spark, "sales")
    copies.replace_copy(spark.createDataFrame(rows, TRANSACTIONS), lines)
    found = sales_refresh.replay_cleanup(spark, lines, sales).collect()
    assert {(r.product_id, r.replays, r.total_quantity, r.total_revenue) for r in found} == \
        {(7, 1, 3, decimal.Decimal("6.00")), (8, 1, 1, None)}
    kept = copies.read_copy(spark, lines, TRANSACTIONS)
    assert sorted(r.transaction_id for r in kept.collect()) == [2, 3, 4, 9]
    assert sales_table.read_sales(spark, sales).count() == 2
    assert sales_refresh.replay_cleanup(spark, lines, sales).count() == 0
    assert copies.read_copy(spark, lines, TRANSACTIONS).count() == 4


def test_a_failed_replacement_leaves_the_old_content(spark):
    path, numbers = fresh_path(spark, "numbers"), spark.range(3)
    assert copies.read_copy(spark, path, numbers.schema).count() == 0
    copies.replace_copy(numbers, path)
    for _ in range(2):
        with pytest.raises(Exception):
            copies.replace_copy(numbers.select(F.raise_error(F.lit("stop")).cast("long").alias("id")), path)
        assert copies.read_copy(spark, path, numbers.schema).count() == 3
    copies.replace_copy(copies.read_copy(spark, path, numbers.schema).filter("id > 0"), path)
    assert copies.read_copy(spark, path, numbers.schema).count() == 2


def test_requests_are_served_over_their_own_horizon(spark):
    sales = sales_frame(spark, list(range(1, 23))).unionByName(sales_frame(spark, [5], store_id=2, first_id=90))
    asked = [(1, 1, 7), (1, 1, 7), (2, 1, 1), (3, 1, 90), (4, 1, 8), (5, 2, 7), (6, 3, 7), (7, None, 7), (8, -1, 1), (9, 1, None)]
    requests = spark.createDataFrame([(i, 1, 1, 5, s, h, None) for i, s, h in asked], FORECAST_REQUESTS)
    rows = forecasting.serve_forecasts(requests, sales, NextUp()).collect()
    by_id = {i: [r for r in rows if r.request_id == i] for i, *_ in asked}
    assert [len(by_id[i]) for i in range(1, 10)] == [14, 1, 90, 1, 1, 1, 1, 1, 1]
    assert [by_id[i][0].status for i in range(1, 10)] == ["ok"] * 3 + ["invalid", "too_short", "no_data"] + ["invalid"] * 3
    assert (by_id[4][0].day, by_id[4][0].date, by_id[4][0].predicted_demand) == (0, None, None)
    first = by_id[2][0]
    assert (first.day, first.date, first.predicted_demand) == (1, dt.date(2024, 1, 23), decimal.Decimal("23.00"))


def test_exported_reports_agree(spark, sf01, data_root):
    sales, log = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("daily_sales", "anomaly_log"))
    folder = fresh_path(spark, "reports")
    for _ in range(2):
        rows = {(r.report, r.store_id): r for r in report_export.report_export(spark, sales, log, NextUp(), folder).collect()}
    stores = {s for name, s in rows if name == "forecast"}
    assert stores
    for s in stores:
        parts = [rows[name, s] for name in ("forecast", "forecast_weekly", "forecast_monthly")]
        assert [p.n_rows for p in parts] == [90, 13, 3] and len({p.units for p in parts}) == 1
    assert sum(r.n_rows for (name, _), r in rows.items() if name == "anomalies") == log.filter("anomaly_flag").count()
