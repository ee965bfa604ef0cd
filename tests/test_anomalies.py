"""Z-score detector, severity classes and the top-anomaly limit."""

import datetime as dt
import decimal
import math

import pytest

from tillcast.operators import anomalies as an
from tillcast.schemas import ANOMALIES

from tests.helpers import sales_frame


def test_spike_scores_and_flags(spark):
    z = an.store_zscore(sales_frame(spark, [10] * 9 + [110])).orderBy("id").collect()
    assert all(abs(r["z_score"] + 0.3162) < 1e-4 and not r["zscore_flag"] for r in z[:9])
    assert abs(z[9]["z_score"] - 2.8460) < 1e-4 and z[9]["zscore_flag"]


def test_flat_store_dropped_single_row_kept(spark):
    sales = sales_frame(spark, [5, 5, 5], store_id=1).unionByName(sales_frame(spark, [7], store_id=2, first_id=10))
    rows = an.store_zscore(sales).collect()
    assert [(r["store_id"], r["z_score"], r["zscore_flag"]) for r in rows] == [(2, None, False)]


def test_severity_edges(spark):
    zs = [None, "0", "2", "-2.5", "3", "-3.1"]
    rows = [(i, 1, 1, None, True, None if z is None else decimal.Decimal(z), None) for i, z in enumerate(zs)]
    log = spark.createDataFrame(rows, ANOMALIES)
    got = [r["severity"] for r in an.anomaly_severity(log).orderBy("id").collect()]
    assert got == ["Unknown", "Medium", "Medium", "High", "High", "Critical"]


def test_top_anomalies_orders_signed_nulls_last_and_checks_limit(spark):
    zs = ["1.5", None, "-4", "3", "3"]
    rows = [(i + 1, 1, 1, None, True, None if z is None else decimal.Decimal(z), None) for i, z in enumerate(zs)]
    log = spark.createDataFrame(rows, ANOMALIES)
    top = an.top_anomalies(log, 100).orderBy("rank").collect()
    assert [r["id"] for r in top] == [4, 5, 1, 3, 2]
    for bad in (0, 101, 2.5):
        with pytest.raises(ValueError):
            an.top_anomalies(log, bad)


def test_alerts_boundaries(spark):
    zs = ["3", "2", "3.0001", None, "-2.5", "1", "1"]
    rows = [(i + 1, 1, 1, None, True, None if z is None else decimal.Decimal(z), None) for i, z in enumerate(zs)]
    a = an.anomaly_alerts(spark.createDataFrame(rows, ANOMALIES)).first()
    assert (a["critical_count"], a["high_count"], a["unknown_count"], a["total"], a["review"]) == (1, 2, 1, 7, True)


def test_detection_run_laws(spark):
    import datetime as dt
    from functools import reduce

    import numpy as np
    from pyspark.sql import functions as F

    from tillcast.plans.anomaly_run import anomaly_detection_run
    from tillcast.session import fresh_path
    rng = np.random.default_rng(11)
    frames = []
    for s in range(1, 5):
        q = [int(v) for v in rng.normal(50, 5, 120)]
        if s == 2:
            q[60] = 5000
        frames.append(sales_frame(spark, q, store_id=s, product_id=s, first_id=s * 1000))
    sales = reduce(lambda a, b: a.unionByName(b), frames)
    path = fresh_path(spark, "test-anomalies")
    result, reports = anomaly_detection_run(spark, sales, path, dt.datetime(2024, 6, 1))
    rows = {r["id"]: r for r in result.collect()}
    assert 2060 in rows and rows[2060]["forest_flag"] and rows[2060]["zscore_flag"]
    z = an.store_zscore(sales).filter(F.abs("z_score") > 2).select("id").collect()
    assert {r["id"] for r in z} <= set(rows)
    assert reports["counts"]["forest_count"] <= math.ceil(0.05 * (480 - 1))
    assert reports["saved"] == len(rows) == spark.read.parquet(path).count()
    assert reports["stores"][0]["store_id"] in (1, 2, 3, 4) and len(reports["top"]) <= 10
