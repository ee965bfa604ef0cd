"""Merging a newer history export into the sales table."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, duck
from tillcast.operators.rollup import MONTH_IDS
from tillcast.plans.history_update import HISTORY_UPDATE_SQL, history_update, is_history
from tillcast.session import fresh_path
from tillcast.sources.sales_table import conform, read_sales, write_sales


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_update_lists_changes_once_and_keeps_everything_else(spark, data_root, folder):
    root, path, conflicts = f"{data_root}/{folder}", fresh_path(spark, "sales"), fresh_path(spark, "conflicts")
    export, before = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("store_days", "daily_sales"))
    rolled_up = before.filter("total_revenue is not null").limit(1).withColumn("id", F.lit(MONTH_IDS + 1))
    before = before.unionByName(rolled_up).checkpoint()
    write_sales(spark, conform(before), path)
    changes = history_update(spark, export, path, conflicts)
    assert_same_rows(changes.collect(), duck(root).execute(HISTORY_UPDATE_SQL).fetchall())

    day, after = ["store_id", "sale_date"], read_sales(spark, path)
    written = changes.filter("change != 'conflict'")
    stored = after.filter(is_history()).join(written, day)
    assert stored.count() == written.count() == stored.filter("total_quantity = new_quantity").count()
    assert stored.filter(F.col("id") > MONTH_IDS).count() == 0
    other = lambda rows: conform(rows).join(written.withColumn("product_id", F.col("store_id")), [*day, "product_id"], "left_anti")
    assert other(after).exceptAll(other(before)).count() == other(before).exceptAll(other(after)).count() == 0
    assert after.count() == after.select("id").distinct().count()

    again = history_update(spark, export, path, conflicts)
    assert again.filter("change != 'conflict'").count() == 0
    assert again.count() == changes.filter("change = 'conflict'").count()
