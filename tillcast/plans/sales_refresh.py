"""Jobs that change the sales table: rollup upserts, late-row backfill, feature refresh, history load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.functions.ids import assign_ids
from tillcast.operators.features import SERIES, refresh_features, series_window
from tillcast.operators.history import history_rows
from tillcast.operators.reconciliation import distinct_sales, replayed_days
from tillcast.operators.reports import dataset_profile
from tillcast.operators.rollup import ROLLUP_KEY, daily_rollup, late_row_rollup, upsert_rollup
from tillcast.schemas import TRANSACTIONS
from tillcast.sources.copies import read_copy, replace_copy
from tillcast.sources.csv_files import csv_scan
from tillcast.sources.sales_table import (changed_months, conform, features_refreshed, months_of, note_changes, read_sales,
                                         replace_months, table_months, with_month, write_sales)

#: Rows before a row, and days, that its stored features read.
ROWS_BACK, DAYS_BACK = 6, 7


def upsert_into(spark: SparkSession, table_path: str, rollup: DataFrame) -> DataFrame:
    """Replace rows with the rollup's keys and add one row per key, rewriting only touched months.

    Returns the rollup as materialised for the upsert, so callers can report it without
    recomputing it from the sale lines.
    """
    rollup = rollup.checkpoint()
    months = months_of(rollup)
    note_changes(spark, table_path, months)
    touched = read_sales(spark, table_path, months)
    replace_months(spark, conform(upsert_rollup(touched, rollup)), table_path)
    return rollup


def reached_months(spark: SparkSession, table_path: str, changed: list[str], months: list[str | None]) -> list[str]:
    """The changed months and those with a row that reads one of theirs: up to six rows or seven days later."""
    later = [m for m in months if m is not None and m >= min(changed)]
    if set(later) <= set(changed):
        return later
    rows = with_month(read_sales(spark, table_path, later).select("id", *SERIES, "sale_date"))
    fresh = F.max(F.col("sale_month").isin(changed))
    days = Window.partitionBy(*SERIES).orderBy(F.unix_date("sale_date")).rangeBetween(-DAYS_BACK, 0)
    read = fresh.over(series_window().rowsBetween(-ROWS_BACK, 0)) | fresh.over(days)
    return sorted({*changed, *months_of(rows.withColumn("reads", read).filter("reads"))} & set(later))


def refreshed_months(spark: SparkSession, table_path: str, changed: list[str]) -> DataFrame:
    """All rows of the months that the changed ones can reach, with their features computed anew.

    They need the rows before them. Those come from the months between and the two before; older months are
    only searched for series that still lack some, and give at most six rows each.
    """
    months = table_months(spark, table_path)
    reached = reached_months(spark, table_path, changed, months)
    if not reached:
        return read_sales(spark, table_path, [])
    narrow = lambda some: read_sales(spark, table_path, some).select("id", *SERIES, "sale_date", "total_quantity")
    before = [m for m in months if m is not None and m < reached[0]]
    rows, near = read_sales(spark, table_path, reached), narrow(before[-2:])
    held = near.groupBy(*SERIES).count()
    short = rows.select(*SERIES).distinct().join(held, SERIES, "left").filter(F.coalesce("count", F.lit(0)) < ROWS_BACK)
    last = F.row_number().over(Window.partitionBy(*SERIES).orderBy(F.desc("sale_date"), F.desc("id")))
    older = (narrow([*before[:-2], None]).join(short, SERIES, "left_semi").withColumn("last", last)
             .filter(F.col("last") <= ROWS_BACK).drop("last"))
    between = narrow([m for m in months if m is not None and reached[0] < m < reached[-1] and m not in reached])
    context = near.unionByName(older).unionByName(between).withColumn("context", F.lit(True))
    return refresh_features(conform(rows).withColumn("context", F.lit(False)).unionByName(context, allowMissingColumns=True)).filter(
        ~F.col("context"))


def refresh_table_features(spark: SparkSession, table_path: str) -> None:
    """Bring calendar lags and the rolling mean up to date in every row.

    Only months that changed since the last refresh, or that read rows of theirs, are written again. The whole
    table is read and written if it was never refreshed, or if rows without a date changed.
    """
    changed = changed_months(spark, table_path)
    if changed is None or None in changed:
        replace_months(spark, conform(refresh_features(conform(read_sales(spark, table_path)))), table_path)
    elif changed:
        replace_months(spark, conform(refreshed_months(spark, table_path, changed)), table_path)
    features_refreshed(spark, table_path)


def nightly_sales_refresh(spark: SparkSession, transactions: DataFrame, table_path: str,
                          run_date: dt.date | None = None) -> DataFrame:
    """Roll up ``run_date`` (every date when None), upsert, then bring all features up to date."""
    upsert_into(spark, table_path, daily_rollup(transactions, run_date))
    refresh_table_features(spark, table_path)
    return read_sales(spark, table_path)


def late_row_backfill(spark: SparkSession, transactions: DataFrame, table_path: str, since_id: int) -> DataFrame:
    """Re-roll the dates touched by lines above ``since_id`` and replace those keys in the table."""
    return upsert_into(spark, table_path, late_row_rollup(transactions, since_id))


def replay_cleanup(spark: SparkSession, lines_path: str, sales_path: str) -> DataFrame:
    """Remove replayed lines from the transactions table and correct the days they inflated.

    Returns the corrected days. The sales table is corrected first: if the run fails between the two
    steps, the replays are still there and the next run finds them again.
    """
    kept = distinct_sales(read_copy(spark, lines_path, TRANSACTIONS)).checkpoint()
    days = upsert_into(spark, sales_path, replayed_days(kept))
    replace_copy(kept.select("line.*"), lines_path)
    return days


def load_history_rows(spark: SparkSession, history: DataFrame, stores: DataFrame, table_path: str) -> DataFrame:
    """Replace the whole sales table with the normalised trading days of the history, new ids."""
    rows = history_rows(history, stores).checkpoint()
    with_ids = assign_ids(rows, ["store_id", "sale_date", "total_quantity", "avg_price", "promo_flag",
                                 "day_of_week"], 0)
    write_sales(spark, conform(with_ids), table_path)
    return rows


def history_load(spark: SparkSession, history_csv: str, stores_csv: str, table_path: str):
    """Read both CSV exports, keep trading days, normalise, replace the table; report a profile."""
    history, stores = csv_scan(spark, history_csv, stores_csv)
    rows = load_history_rows(spark, history, stores, table_path)
    profile = dataset_profile(read_sales(spark, table_path), history).filter(F.col("source") == "daily_sales")
    return rows, profile
