"""Promotion effect, reorder and forecast backtests, and replacing the model in use."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import sales_frame
from tillcast.models.artefacts import load_model, save_model
from tillcast.operators.promotions import promotion_effect
from tillcast.operators.reorder_backtest import reorder_backtest
from tillcast.plans.forecast_backtest import forecast_backtest, method_errors
from tillcast.plans.training_run import model_refresh, train_sequence_model
from tillcast.session import fresh_path

MONDAY = dt.date(2024, 1, 1)


def promoted(spark, units, flags, days):
    rows = sales_frame(spark, units, gaps=days)
    flag = F.element_at(F.array(*[F.lit(f).cast("int") for f in flags]), F.col("id").cast("int"))
    return rows.withColumn("promo_flag", flag)


def test_promotions_are_compared_with_the_same_weekday(spark):
    # Mondays of 100 and 120 without promotion, one of 132 with it; a promoted Tuesday has nothing to compare with.
    sales = promoted(spark, [100, 120, 132, 900, None, 50], [0, 0, 1, 1, 1, None], [0, 7, 14, 15, 21, 28])
    row, = promotion_effect(sales).collect()
    assert (row.promo_days, row.promo_units, row.expected_units) == (1, 132, 110.0) and abs(row.uplift - 0.2) < 1e-12
    assert promotion_effect(promoted(spark, [0, 5], [0, 1], [0, 7])).first().uplift is None
    assert promotion_effect(sales.limit(0)).count() == 0


def test_reorder_point_covers_demand_that_equals_it(spark):
    row = reorder_backtest(sales_frame(spark, [10] * 10)).first()
    assert (row.tested_days, row.short_days, row.service_level, row.max_shortfall) == (7, 0, 1.0, 0.0)
    # Means of 5 give reorder points of 16: three days of 16 in all are covered, of 17 are not.
    for last, short in ((6, 0), (7, 1)):
        row = reorder_backtest(sales_frame(spark, [5, 5, 5, last], gaps=[0, 1, 2, 3])).first()
        assert (row.tested_days, row.short_days, row.max_shortfall) == (1, short, float(short))
    twice = sales_frame(spark, [10, 10, 10, 10]).union(sales_frame(spark, [99], first_id=0))
    assert reorder_backtest(twice).first().short_days == 0
    assert reorder_backtest(twice.limit(0)).count() == 0


def weekly_sales(spark, days=120):
    """Two series with a weekly pattern, made up for the test."""
    units = [20 + 10 * (i % 7 == 0) + i % 7 for i in range(days)]
    return sales_frame(spark, units).union(sales_frame(spark, [u + 5 for u in units], store_id=2, product_id=2, first_id=1000))


def test_forecasts_know_nothing_after_their_cutoff(spark):
    sales = weekly_sales(spark)
    cutoffs = [MONDAY + dt.timedelta(days=d) for d in (99, 106)]
    run = lambda rows: {(r.store_id, r.cutoff, r.method, r.ds): r for r in
                        forecast_backtest(spark, rows, cutoffs, max_epochs=2, hidden=4).collect()}
    got = run(sales)
    assert len(got) == 2 * 2 * 2 * 7
    later = F.col("sale_date") > F.lit(cutoffs[0])
    other = run(sales.withColumn("total_quantity", F.when(later, F.col("total_quantity") * 50).otherwise(F.col("total_quantity"))))
    first = [k for k in got if k[1] == cutoffs[0]]
    assert all(got[k].yhat == pytest.approx(other[k].yhat, rel=1e-5) and other[k].y == 50 * got[k].y for k in first)
    for store in (1, 2):
        miss = {m: sum(abs(r.y - r.yhat) for k, r in got.items() if k[0] == store and k[2] == m) for m in ("seasonal", "sequence")}
        best = min(miss, key=miss.get)
        assert all(r.preferred == (k[2] == best) for k, r in got.items() if k[0] == store)
    errors = {r.method: r for r in method_errors(spark.createDataFrame(list(got.values()))).collect()}
    assert errors["seasonal"].n == 28 and errors["seasonal"].coverage is not None and errors["sequence"].coverage is None


def test_only_a_better_model_replaces_the_one_in_use(spark):
    sales, path = weekly_sales(spark), fresh_path(spark, "model-in-use")
    good = train_sequence_model(spark, sales, max_epochs=3, hidden=4)
    weak = train_sequence_model(spark, sales, max_epochs=3, hidden=4)
    weak.target_mean += 500
    for current, epochs, replaced in ((weak, 3, True), (good, 3, False)):
        save_model(spark, current, path)
        rows = {r.model: r for r in model_refresh(spark, sales, path, max_epochs=epochs, hidden=4).collect()}
        assert rows["new"].active == replaced != rows["current"].active and rows["new"].n == rows["current"].n > 0
        assert load_model(spark, path).target_mean == pytest.approx(good.target_mean)
    rows = model_refresh(spark, sales.limit(0), path).collect()
    assert [(r.model, r.n, r.active) for r in rows] == [("current", 0, True), ("new", 0, False)]
