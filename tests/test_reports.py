"""Inventory, horizon, band, history and label goldens."""

import datetime as dt

from tillcast.operators import horizon, history, inventory, reports
from tillcast.schemas import STORE_DAYS

from tests.helpers import sales_frame


def test_reorder_on_low_last_day(spark):
    recs = inventory.inventory_recommendations(sales_frame(spark, [100] * 6 + [30])).orderBy("rank").collect()
    last = recs[0]
    assert (last["rolling_mean"], last["safety_stock"], last["reorder_point"], last["status"]) == \
        (90.0, 18.0, 288.0, "Reorder Soon")
    assert all(r["status"] == "OK" for r in recs[1:])


def test_reorder_keeps_only_latest_twenty(spark):
    recs = inventory.inventory_recommendations(sales_frame(spark, list(range(1, 41))))
    assert recs.count() == 20
    top = recs.orderBy("rank").first()
    assert top["current_demand"] == 40.0 and top["rolling_mean"] == 37.0


def daily_constant(spark, value=100.0, days=90):
    start = dt.date(2024, 1, 1)
    return spark.createDataFrame([(1, i + 1, start + dt.timedelta(days=i + 1), value) for i in range(days)],
                                 "store_id bigint, day int, date date, predicted_demand double")


def test_horizon_blocks(spark):
    daily = daily_constant(spark, 10.0)
    weeks = {r["week"]: r["total_demand"] for r in horizon.forecast_weekly(daily).collect()}
    assert len(weeks) == 13 and all(weeks[w] == 70.0 for w in range(1, 13)) and weeks[13] == 60.0
    months = [r["total_demand"] for r in horizon.forecast_monthly(daily).collect()]
    assert months == [300.0, 300.0, 300.0]


def test_band_edges(spark):
    band = {r["day"]: r for r in horizon.forecast_band(daily_constant(spark)).collect()}
    assert round(band[1]["lower"], 2) == 85.0 and round(band[1]["upper"], 2) == 115.0
    assert round(band[90]["lower"], 2) == 69.87 and round(band[90]["upper"], 2) == 135.47


def test_history_row_normalised(spark):
    rows = [(1115, 5, dt.date(2015, 7, 31), 500, 0, 1, 1, "0", 0),
            (5, 5, dt.date(2015, 7, 31), 10, None, 1, 0, "a", 0),
            (42, 5, dt.date(2015, 7, 31), 0, 3, 1, 0, "0", 0)]
    lines = spark.createDataFrame(rows, STORE_DAYS)
    norm = {r["store_id"]: r for r in history.normalize_history(lines).collect()}
    assert norm[1115]["product_code"] == "P1115" and float(norm[1115]["avg_price"]) == 500.0
    assert norm[5]["product_code"] == "P005" and norm[5]["avg_price"] is None
    assert norm[42]["product_code"] == "P042"
    loaded = history.history_rows(lines).collect()
    assert sorted(r["product_id"] for r in loaded) == [5, 1115]


def test_labels_format_thousands(spark):
    sales = sales_frame(spark, [1234567, 1])
    row = reports.report_labels(sales).first()
    assert row["total_units_text"] == "1,234,568" and row["avg_units_text"] == "617,284.0"
    assert row["store_label"] == "Store 1" and row["product_label"] == "Product 1"


def test_summary_of_empty_table_is_one_row(spark):
    empty = sales_frame(spark, []).limit(0)
    row = reports.sales_summary(empty).collect()
    assert len(row) == 1 and row[0]["total_records"] == 0 and row[0]["total_units"] == 0


def test_reports_cover_every_date_of_the_table(spark, tmp_path):
    from tillcast.plans import jobs
    days = [dt.date(2011, 5, 1), dt.date(2031, 5, 1)]
    for n, day in enumerate(days):
        sales_frame(spark, [3], start=day, first_id=n + 1).write.mode("append").parquet(f"{tmp_path}/daily_sales.parquet")
    assert sorted(r.sale_date for r in jobs.sales_trend(spark, str(tmp_path)).collect()) == days
    assert [r.ds for r in jobs.series_slice(spark, str(tmp_path)).collect()] == days
    assert jobs.csv_export(spark, str(tmp_path)).count() == 2
