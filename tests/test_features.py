"""Series features on small hand-built series."""

import datetime as dt

from tillcast.operators import features as fe
from tillcast.operators.recent import forecast_eligibility, latest_sequence

from tests.helpers import sales_frame


def by_id(df, col):
    return [r[col] for r in df.orderBy("id").collect()]


def test_gaps_separate_calendar_and_row_lags(spark):
    sales = sales_frame(spark, [10, 20, 40, 80], gaps=[0, 1, 3, 7])
    cal = fe.calendar_lags(sales)
    assert by_id(cal, "lag_1") == [None, 10, None, None]
    assert by_id(cal, "lag_7") == [None, None, None, 10]
    assert by_id(fe.row_lags(sales), "lag_1") == [None, 10, 20, 40]
    assert [float(v) for v in by_id(fe.rolling_mean_7(sales), "rolling_mean_7")] == [10.0, 15.0, 23.33, 37.5]


def test_calendar_lag_takes_largest_id_of_a_repeated_day(spark):
    from tillcast.schemas import SALES
    rows = [(1, 1, 1, dt.date(2024, 1, 1), 5) + (None,) * 7,
            (2, 1, 1, dt.date(2024, 1, 1), 9) + (None,) * 7,
            (3, 1, 1, dt.date(2024, 1, 2), 1) + (None,) * 7]
    lags = fe.calendar_lags(spark.createDataFrame(rows, SALES))
    assert by_id(lags, "lag_1") == [None, None, 9]


def test_ramp_features_and_one_sequence(spark):
    sales = sales_frame(spark, list(range(1, 23)))
    table = fe.feature_table(sales).orderBy("id").collect()
    assert len(table) == 15
    first = table[0]
    assert [first["total_quantity"], first["lag_1"], first["lag_7"], first["rolling_7"], float(first["avg_price"]),
            first["day_of_week"], first["is_weekend"], first["month"]] == [8, 7, 1, 4, 2.0, 0, 0, 1]
    assert abs(first["rolling_std"] - 2.1602) < 1e-4
    seqs = fe.training_sequences(fe.feature_table(sales)).collect()
    assert len(seqs) == 1 and seqs[0]["y"] == 22.0 and len(seqs[0]["x"]) == 14


def test_series_without_nulls_keeps_last_n_minus_7(spark):
    sales = sales_frame(spark, [3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5, 8])
    assert fe.drop_incomplete_features(sales).count() == 12 - 7


def test_eligibility_classes(spark):
    from functools import reduce
    frames = [sales_frame(spark, list(range(1, n + 1)), store_id=s, product_id=s, first_id=s * 100)
              for s, n in [(2, 13), (3, 14), (4, 20), (5, 21)]]
    sales = reduce(lambda a, b: a.unionByName(b), frames)
    requests = spark.createDataFrame([(1,)], "store_id bigint")
    status = {r["store_id"]: r["status"] for r in forecast_eligibility(sales, requests).collect()}
    assert status == {1: "no_data", 2: "too_short", 3: "too_few_clean", 4: "too_few_clean", 5: "ok"}
    seq = latest_sequence(sales).collect()
    assert [r["store_id"] for r in seq] == [5]
    x = seq[0]["x"]
    assert len(x) == 14 and x[0][0] == 8.0 and x[-1][0] == 21.0 and x[-1][1] == 20.0
