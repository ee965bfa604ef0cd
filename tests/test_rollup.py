"""Daily rollup, upserts into the sales table and the feature refresh."""

import datetime as dt
import decimal
import re

import pytest
from pyspark.sql import functions as F

from tillcast.operators.rollup import daily_rollup
from tillcast.plans import sales_refresh
from tillcast.schemas import TRANSACTIONS
from tillcast.session import fresh_path
from tillcast.sources import sales_table

from tests.helpers import sales_frame


def lines(spark):
    d = dt.datetime
    rows = [(1, 7, 3, 2, decimal.Decimal("10.50"), d(2024, 1, 1, 9)),
            (2, 7, 3, 3, decimal.Decimal("20.00"), d(2024, 1, 1, 23, 59, 59, 999999)),
            (3, 7, 3, 1, decimal.Decimal("5.00"), d(2024, 1, 2, 0, 0, 0))]
    return spark.createDataFrame(rows, TRANSACTIONS)


def test_day_boundary(spark):
    day1 = daily_rollup(lines(spark), dt.date(2024, 1, 1)).collect()
    assert len(day1) == 1
    assert (day1[0]["total_quantity"], day1[0]["total_revenue"], day1[0]["avg_price"]) == \
        (5, decimal.Decimal("81.00"), decimal.Decimal("16.20"))
    assert daily_rollup(lines(spark)).count() == 2


def test_zero_quantity_day_has_null_price(spark):
    d = dt.datetime(2024, 3, 1, 10)
    rows = [(1, 1, 1, 4, decimal.Decimal("2.00"), d), (2, 1, 1, -4, decimal.Decimal("2.00"), d)]
    r = daily_rollup(spark.createDataFrame(rows, TRANSACTIONS)).first()
    assert r["total_quantity"] == 0 and r["avg_price"] is None


def test_upsert_replaces_keys_keeps_other_feed_and_is_repeatable(spark):
    path = fresh_path(spark, "test-sales")
    history = sales_frame(spark, [50, 60], store_id=3, product_id=3, start=dt.date(2023, 12, 31))
    rolled = sales_frame(spark, [99], store_id=3, product_id=7, start=dt.date(2024, 1, 1)) \
        .withColumn("id", F.lit(10).cast("bigint"))
    sales_table.write_sales(spark, history.unionByName(rolled), path)
    rollup = daily_rollup(lines(spark), dt.date(2024, 1, 1))
    sales_refresh.upsert_into(spark, path, rollup)
    first = sorted(tuple(r) for r in sales_table.read_sales(spark, path).select(
        "id", "product_id", "sale_date", "total_quantity").collect())
    sales_refresh.upsert_into(spark, path, rollup)
    second = sorted(tuple(r) for r in sales_table.read_sales(spark, path).select(
        "id", "product_id", "sale_date", "total_quantity").collect())
    assert first == second
    assert len(first) == 3
    assert (7, dt.date(2024, 1, 1), 5) in [r[1:] for r in first]
    assert [r[0] for r in first][:2] == [1, 2] and len({r[0] for r in first}) == 3


def test_add_columns_is_repeatable(spark):
    path = fresh_path(spark, "test-sales")
    base = sales_frame(spark, [1, 2, 3]).drop("lag_1", "lag_7", "rolling_mean_7", "promo_flag")
    sales_table.write_sales(spark, base, path)
    added = sales_table.add_columns(spark, path)
    assert set(added) == {"lag_1", "lag_7", "rolling_mean_7", "promo_flag"}
    assert sales_table.add_columns(spark, path) == []
    table = sales_table.read_sales(spark, path)
    assert table.count() == 3 and table.filter(F.col("lag_1").isNotNull()).count() == 0


def test_refresh_writes_features_back(spark):
    path = fresh_path(spark, "test-sales")
    sales_table.write_sales(spark, sales_frame(spark, [10, 20, 40, 80], gaps=[0, 1, 3, 7]), path)
    sales_refresh.refresh_table_features(spark, path)
    rows = sales_table.read_sales(spark, path).orderBy("id").collect()
    assert [r["lag_1"] for r in rows] == [None, decimal.Decimal("10.00"), None, None]
    assert [float(r["rolling_mean_7"]) for r in rows] == [10.0, 15.0, 23.33, 37.5]


def test_create_tables_only_when_absent(spark):
    from tillcast.sources.tables import create_tables
    locations = {n: fresh_path(spark, n) for n in ("transactions", "daily_sales", "predictions", "anomalies")}
    assert all(create_tables(spark, locations).values())
    assert not any(create_tables(spark, locations).values())
    sales = locations["daily_sales"]
    assert sales_table.read_sales(spark, sales).columns[:4] == ["id", "product_id", "store_id", "sale_date"]
    for name in ("transactions", "predictions", "anomalies"):
        assert spark.read.parquet(locations[name]).count() == 0
    sales_refresh.upsert_into(spark, sales, daily_rollup(lines(spark)))
    assert sales_table.read_sales(spark, sales).count() == 2


def test_upsert_into_a_new_table_starts_it(spark):
    path = fresh_path(spark, "sales")
    assert sales_table.read_sales(spark, path).count() == 0
    sales_table.write_sales(spark, sales_table.conform(sales_table.read_sales(spark, path)), path)
    assert sales_table.read_sales(spark, path).columns == sales_table.read_sales(spark, fresh_path(spark, "x")).columns
    sales_refresh.upsert_into(spark, path, daily_rollup(lines(spark)))
    stored = sales_table.read_sales(spark, path).orderBy("sale_date").collect()
    assert [(r["sale_date"], r["total_quantity"]) for r in stored] == [(dt.date(2024, 1, 1), 5), (dt.date(2024, 1, 2), 1)]
    assert stored[1]["id"] == stored[0]["id"] + 1


def test_upsert_reads_only_touched_months(spark):
    path = fresh_path(spark, "sales")
    sales_table.write_sales(spark, sales_frame(spark, list(range(90))), path)
    months = sales_table.months_of(daily_rollup(lines(spark)))
    rows = sales_table.read_sales(spark, path, months)
    assert months == ["2024-01"] and rows.count() == 31 and len(rows.inputFiles()) == 3
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*sale_month", plan)
    before = {f for f in rows.inputFiles() if "2024-01" not in f}
    sales_refresh.upsert_into(spark, path, daily_rollup(lines(spark)))
    after = sales_table.read_sales(spark, path)
    assert after.count() == 92 and before < set(after.inputFiles())


def test_added_columns_rewrite_no_data(spark):
    path = fresh_path(spark, "sales")
    sales_table.write_sales(spark, sales_frame(spark, [1, 2]).drop("lag_1"), path)
    files = sales_table.read_sales(spark, path).inputFiles()
    assert sales_table.add_columns(spark, path) == ["lag_1"]
    assert sales_table.read_sales(spark, path).inputFiles() == files


def test_rows_without_a_date_survive_an_upsert_once(spark):
    path = fresh_path(spark, "sales")
    undated = sales_frame(spark, [4]).withColumn("sale_date", F.lit(None).cast("date"))
    sales_table.write_sales(spark, undated, path)
    d = dt.datetime(2024, 1, 1, 10)
    sold = [(1, 5, 1, 4, decimal.Decimal("2.00"), None), (2, 5, 1, 4, decimal.Decimal("2.00"), d)]
    for _ in range(2):
        sales_refresh.upsert_into(spark, path, daily_rollup(spark.createDataFrame(sold, TRANSACTIONS)))
        assert sales_table.read_sales(spark, path).count() == 3


def test_late_rows_reroll_whole_days(spark):
    from tillcast.operators.rollup import late_row_rollup
    assert {r["sale_date"]: r["total_quantity"] for r in late_row_rollup(lines(spark), 1).collect()} == \
        {dt.date(2024, 1, 1): 5, dt.date(2024, 1, 2): 1}
    assert late_row_rollup(lines(spark), 3).count() == 0


def three_series(spark, days=300):
    """Made-up sales from 2024-01-01 to the autumn: one dense series, one with gaps, one of a few rows."""
    dense = sales_frame(spark, [i % 9 for i in range(days)], store_id=1)
    gaps = list(range(0, 60, 3)) + [150, 151, 158, *range(200, days, 11)]
    sparse = sales_frame(spark, [i % 5 for i in gaps], gaps=gaps, store_id=2, first_id=2000)
    short = sales_frame(spark, [4, 5, 6], gaps=[10, 250, 257], store_id=3, first_id=4000)
    return dense.unionByName(sparse).unionByName(short)


def test_refresh_writes_only_months_that_a_change_reaches(spark):
    path, whole = fresh_path(spark, "test-sales"), fresh_path(spark, "test-sales")
    sales_table.write_sales(spark, three_series(spark), path)
    sales_refresh.refresh_table_features(spark, path)  # a new table: all months
    for stores, day in (((1,), dt.date(2024, 3, 30)), ((2, 3), dt.date(2024, 2, 27)), ((1, 2, 3, 4), dt.date(2024, 10, 26))):
        before = set(sales_table.read_sales(spark, path).inputFiles())
        sold = [(i, 1, s, 100 + s, decimal.Decimal("1.00"), dt.datetime.combine(day, dt.time(9))) for i, s in enumerate(stores)]
        result = sales_refresh.nightly_sales_refresh(spark, spark.createDataFrame(sold, TRANSACTIONS), path, day)
        kept = {re.search(r"sale_month=([^/]+)", f)[1] for f in before & set(result.inputFiles())}
        assert kept == {f"2024-{m:02d}" for m in range(1, 11)} - {
            3: {"2024-03", "2024-04"}, 2: {"2024-02", "2024-03", "2024-05", "2024-06", "2024-07", "2024-08", "2024-09"},
            10: {"2024-10"}}[day.month]
        sales_table.write_sales(spark, result, whole)
        sales_refresh.refresh_table_features(spark, whole)
        full = sales_table.read_sales(spark, whole)
        assert result.count() == full.count() and result.exceptAll(full).count() == 0
    again = set(result.inputFiles())
    sales_refresh.refresh_table_features(spark, path)  # nothing changed since
    assert set(sales_table.read_sales(spark, path).inputFiles()) == again


def test_a_failed_load_leaves_the_old_table(spark):
    path = fresh_path(spark, "test-sales")
    sales_table.write_sales(spark, sales_frame(spark, [1, 2, 3]), path)
    broken = sales_frame(spark, [7] * 40).withColumn("store_id", F.when(F.col("id") < 40, F.col("store_id")).otherwise(
        F.raise_error(F.lit("made to fail midway")).cast("long")))
    with pytest.raises(Exception, match="made to fail midway"):
        sales_table.write_sales(spark, broken, path)
    assert [r.total_quantity for r in sales_table.read_sales(spark, path).orderBy("id").collect()] == [1, 2, 3]
    sales_table.write_sales(spark, sales_table.read_sales(spark, path).filter("total_quantity > 1"), path)
    assert sales_table.read_sales(spark, path).count() == 2
