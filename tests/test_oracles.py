"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from tillcast.models.seasonal import SHORT_HISTORY_FORECAST_SQL
from tillcast.operators import anomalies as an
from tillcast.operators import features as fe
from tillcast.operators import history as hi
from tillcast.operators import inventory as inv
from tillcast.operators import promotions as pr
from tillcast.operators import recent as rc
from tillcast.operators import reorder_backtest as rb
from tillcast.operators import reports as rp
from tillcast.operators.horizon import FORECAST_CALENDAR_SQL
from tillcast.operators.subsets import KEEP_LONGEST_STORES_SQL
from tillcast.plans import jobs
from tillcast.sources.replica import REPLICATE_SALES_SQL, REPLICATE_TOP_ANOMALIES_SQL
from tillcast.sources.tables import TABLE_SCAN_SQL

from tests.helpers import assert_same_rows, duck

TREND = rp.SALES_TREND_SQL.format(start="2013-01-01", end="2016-12-31")

CASES = {
    "sales_summary": (jobs.sales_summary, rp.SALES_SUMMARY_SQL),
    "dataset_profile": (jobs.dataset_profile, rp.DATASET_PROFILE_SQL),
    "last_sale_date": (jobs.last_sale_date, rp.LAST_SALE_DATE_SQL),
    "sales_trend": (jobs.sales_trend, TREND),
    "csv_export": (jobs.csv_export, TREND),
    "top_stores": (jobs.top_stores, rp.TOP_STORES_SQL.format(n=5)),
    "series_slice": (jobs.series_slice, rp.SERIES_SLICE_SQL.format(store_id=1, start="2013-01-01", end="2016-12-31")),
    "report_labels": (jobs.report_labels, rp.REPORT_LABELS_SQL),
    "table_scan": (jobs.table_scan_job, TABLE_SCAN_SQL),
    "row_lags": (jobs.row_lags, fe.ROW_LAGS_SQL),
    "rolling_mean_7": (jobs.rolling_mean_7, fe.ROLLING_MEAN_7_SQL),
    "calendar_lags": (jobs.calendar_lags, fe.CALENDAR_LAGS_SQL),
    "prior_rolling_stats": (jobs.prior_rolling_stats, fe.PRIOR_ROLLING_STATS_SQL),
    "calendar_features": (jobs.calendar_features, fe.CALENDAR_FEATURES_SQL),
    "feature_table": (jobs.feature_table, fe.FEATURE_TABLE_SQL),
    "drop_incomplete_features": (jobs.drop_incomplete_features, fe.DROP_INCOMPLETE_FEATURES_SQL),
    "fill_feature_nulls": (jobs.fill_feature_nulls, an.FILL_FEATURE_NULLS_SQL),
    "forecast_eligibility": (jobs.forecast_eligibility, rc.FORECAST_ELIGIBILITY_SQL),
    "keep_longest_stores": (jobs.keep_longest_stores_job, KEEP_LONGEST_STORES_SQL.format(n=50)),
    "forecast_calendar": (jobs.forecast_calendar_job, FORECAST_CALENDAR_SQL.format(days=90)),
    "inventory_recommendations": (jobs.inventory_recommendations, inv.INVENTORY_RECOMMENDATIONS_SQL),
    "inventory_kpis": (jobs.inventory_kpis, inv.INVENTORY_KPIS_SQL),
    "promotion_effect": (jobs.promotion_effect, pr.PROMOTION_EFFECT_SQL),
    "reorder_backtest": (jobs.reorder_backtest, rb.REORDER_BACKTEST_SQL),
    "filter_trading_days": (jobs.filter_trading_days, hi.FILTER_TRADING_DAYS_SQL),
    "normalize_history": (jobs.normalize_history, hi.NORMALIZE_HISTORY_SQL),
    "join_store_attributes": (jobs.join_store_attributes, hi.JOIN_STORE_ATTRIBUTES_SQL),
    "store_zscore": (jobs.store_zscore, an.STORE_ZSCORE_SQL),
    "top_anomalies": (jobs.top_anomalies, an.TOP_ANOMALIES_SQL.format(n=10)),
    "anomaly_severity": (jobs.anomaly_severity, an.ANOMALY_SEVERITY_SQL),
    "anomaly_map": (jobs.anomaly_map, an.ANOMALY_MAP_SQL),
    "anomaly_alerts": (jobs.anomaly_alerts, an.ANOMALY_ALERTS_SQL),
    "anomaly_store_summary": (jobs.anomaly_store_summary, an.ANOMALY_STORE_SUMMARY_SQL),
    "replicate_sales": (jobs.replicate_sales, REPLICATE_SALES_SQL),
    "short_history_forecast": (jobs.short_history_forecast_job,
                               SHORT_HISTORY_FORECAST_SQL.format(run_date="2016-02-06", periods=7, seed=42)),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, folder):
    root = f"{data_root}/{folder}"
    job, sql = CASES[name]
    assert_same_rows(job(spark, root).collect(), duck(root).execute(sql).fetchall())


def test_replicated_anomalies_match_reference_sql(spark, sf01):
    rows = [r[:5] for r in jobs.replicate_top_anomalies(spark, sf01).collect()]
    assert_same_rows(rows, duck(sf01).execute(REPLICATE_TOP_ANOMALIES_SQL).fetchall())
