"""Sequence model, scalers, metrics, recursion, seasonal fit and isolation forest."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillcast.models import lstm
from tillcast.models.artefacts import compare_artefacts, load_model, save_model
from tillcast.models.isolation_forest import isolation_forest
from tillcast.models.metrics import forecast_metrics
from tillcast.models.recursive import daily_forecast, recursive_forecast, roll_forward
from tillcast.models.scalers import apply_scalers, fit_scalers, scaler_arrays, train_validation_split
from tillcast.models.seasonal import fit_and_forecast, seasonal_forecast, short_history_forecast
from tillcast.models.sequence_model import predict_sequences, train_lstm
from tillcast.operators.features import feature_table, training_sequences
from tillcast.operators.recent import latest_sequence
from tillcast.session import fresh_path

from tests.helpers import sales_frame


def test_gradient_matches_finite_differences():
    p = lstm.init_params(3, 3, 5)
    rng = np.random.default_rng(1)
    x, y = rng.normal(size=(4, 6, 3)), rng.normal(size=4)
    keep = lstm.dropout_keep(42, 2, np.arange(4), 6, 5)
    _, g = lstm.sse_and_grad(p, x, y, keep, 0.2, 3, 5)
    eps = 1e-6
    for k in rng.choice(len(p), 40, replace=False):
        d = np.zeros_like(p)
        d[k] = eps
        num = (lstm.sse_and_grad(p + d, x, y, keep, 0.2, 3, 5)[0] - lstm.sse_and_grad(p - d, x, y, keep, 0.2, 3, 5)[0])
        assert abs(num / (2 * eps) - g[k]) < 1e-6 * max(1.0, abs(g[k]))


def test_parameter_count():
    assert lstm.n_params() == 52289


def test_scaler_golden(spark):
    train = spark.createDataFrame([([[float(v)] * 8], float(v)) for v in (1, 2, 3)], "x array<array<float>>, y float")
    train = train.withColumn("x", F.transform("x", lambda r: F.concat(F.slice(r, 1, 7), F.array(F.lit(5.0).cast("float")))))
    stats = {r["name"]: r for r in fit_scalers(train).collect()}
    assert abs(stats["total_quantity"]["mean"] - 2) < 1e-12 and abs(stats["total_quantity"]["scale"] - 0.8165) < 1e-4
    assert stats["month"]["scale"] == 1.0 and abs(stats["target"]["scale"] - 0.8165) < 1e-4


def test_split_holds_last_series(spark):
    rows = [(p, 1, i, dt.date(2024, 1, 1) + dt.timedelta(days=i)) for p in (1, 2) for i in range(5)]
    df = spark.createDataFrame(rows, "product_id bigint, store_id bigint, target_id bigint, target_date date")
    df = df.withColumn("target_id", F.col("product_id") * 100 + F.col("target_id"))
    split = {r["target_id"]: r["split"] for r in train_validation_split(df).collect()}
    assert sum(v == "train" for v in split.values()) == 8
    assert split[203] == "validation" and split[204] == "validation" and split[202] == "train"


def test_metrics_golden(spark):
    pairs = spark.createDataFrame([(0.0, 1.0), (10.0, 12.0), (20.0, 16.0)], "y double, p double")
    m = forecast_metrics(pairs).first()
    assert abs(m["rmse"] - 2.6458) < 1e-4 and abs(m["mae"] - 2.3333) < 1e-4 and abs(m["mape"] - 46.67) < 1e-2


class LastPlusOne:
    """Stand-in model for the test: predicts the last quantity plus one."""
    def predict_raw(self, x):
        return x[:, -1, 0] + 1.0


def test_recursion_feeds_predictions_back(spark):
    import pyspark.cloudpickle as cp
    import tests.test_models as me
    cp.register_pickle_by_value(me)
    sales = sales_frame(spark, list(range(1, 23)))
    seq = latest_sequence(sales)
    x = np.array([np.stack(r["x"]) for r in seq.collect()], dtype=np.float64)
    assert x[0, -1, 0] == 22.0
    preds = roll_forward(x, LastPlusOne().predict_raw, 5)
    assert preds[0].tolist() == [23.0, 24.0, 25.0, 26.0, 27.0]
    out = recursive_forecast(seq, LastPlusOne(), 7).orderBy("step").collect()
    assert [r["prediction"] for r in out] == [23.0 + i for i in range(7)]
    assert out[0]["date"] == dt.date(2024, 1, 23)
    daily = daily_forecast(recursive_forecast(seq, LastPlusOne(), 90)).orderBy("day").collect()
    assert (daily[29]["month"], daily[30]["month"], daily[6]["week"], daily[7]["week"]) == (1, 2, 1, 2)


def test_frozen_slots():
    x, seen = np.random.default_rng(2).normal(size=(3, 14, 8)), []

    def predict(sequence):
        seen.append(sequence.copy())
        return sequence[:, -1, 0] + 10.0

    roll_forward(x.copy(), predict, 3)
    assert np.array_equal(seen[0], x)
    for before, after in zip(seen, seen[1:]):
        assert np.array_equal(after[:, :-1], before[:, 1:])  # the oldest row is dropped
        assert np.array_equal(after[:, -1, 0], before[:, -1, 0] + 10.0)
        assert np.array_equal(after[:, -1, 1], before[:, -1, 0])
        assert np.array_equal(after[:, -1, 2:], x[:, -1, 2:])


def small_model():
    """Untrained weights and made-up scalers."""
    from tillcast.models.sequence_model import SequenceModel
    return SequenceModel(lstm.init_params(5, 8, 4).astype(np.float32), [float(i) for i in range(8)], [2.0] * 8, 20.0, 5.0, 8, 4)


def test_scaled_values_and_the_way_back(spark):
    x = np.random.default_rng(3).normal(5, 3, (2, 14, 8))
    table = spark.createDataFrame([(i, s.tolist(), 7.0 + i) for i, s in enumerate(x)], "target_id long, x array<array<float>>, y float")
    means, scales = [float(i) for i in range(8)], [i + 0.5 for i in range(8)]
    for i, row in enumerate(apply_scalers(table, means, scales, 4.0, 2.0).orderBy("target_id").collect()):
        assert np.allclose(np.reshape([v for r in row.x_scaled for v in np.atleast_1d(r)], (14, 8)), (x[i] - means) / scales, atol=1e-5)
        assert abs(row.y_scaled - (3.0 + i) / 2.0) < 1e-6
    model = small_model()
    scaled = ((x - model.feature_means) / model.feature_scales).astype(np.float32)
    plain, _ = lstm.forward(model.weights, scaled, None, lstm.DROPOUT, 8, 4)
    assert np.allclose(model.predict_raw(x), plain * 5.0 + 20.0, atol=1e-4)


def test_next_day_and_batch_answers(spark):
    from tillcast.plans.forecasting import predict_batch, predict_next_day
    sales = sales_frame(spark, list(range(40)), store_id=1)
    for store, rows in ((2, 10), (3, 18)):
        sales = sales.unionByName(sales_frame(spark, list(range(rows)), store_id=store, first_id=1000 * store))
    items = [(1, 10, 0, 1, 1), (2, 10, 1, 1, 1), (3, 10, 2, 1, 2), (4, 10, 3, 1, 3), (5, 10, 4, 1, 9), (6, 11, 0, 1, 1), (7, 11, 1, 0, 1),
             (8, 12, 0, 1, None)]
    requests = spark.createDataFrame(items, "request_id long, batch_id long, item_no int, product_id long, store_id long")
    model = small_model()
    latest = np.array([np.stack(r["x"]) for r in latest_sequence(sales).filter("store_id = 1").collect()], np.float64)
    want = round(float(model.predict_raw(latest)[0]), 2)
    found = {r.store_id: (r.status, r.predicted_demand) for r in predict_next_day(sales, model).collect()}
    assert abs(float(found[1][1]) - want) < 0.011 and found[2] == ("too_short", None) and found[3] == ("too_few_clean", None)
    answers = predict_batch(requests, sales, model).orderBy("request_id").collect()
    assert [(r.request_id, r.status) for r in answers] == [
        (1, "ok"), (2, "ok"), (3, "error"), (4, "error"), (5, "error"), (6, "invalid"), (7, "invalid"), (8, "invalid")]
    assert [r.detail for r in answers[2:5]] == ["under 14 rows", "under 14 clean rows", "no data"]
    assert [r.predicted_demand for r in answers] == [found[1][1]] * 2 + [None] * 6


def test_new_sales_are_scored_with_the_model_in_use(spark):
    from tillcast.plans import jobs
    root = fresh_path(spark, "retail")
    save_model(spark, small_model(), jobs.model_path(spark, root))
    for quantities in ([3] * 30, [3] * 30 + [90]):
        sales_frame(spark, quantities).write.mode("overwrite").parquet(f"{root}/daily_sales.parquet")
        assert jobs.trained_model(spark, root).history == small_model().history
        assert jobs.predict_next_day(spark, root).first().status == "ok"
        assert np.array_equal(jobs.trained_model(spark, root).weights, small_model().weights)


def planted_samples(spark, n_series=3, length=80):
    """A learnable series: quantity follows a weekly pattern; made up for the test."""
    from functools import reduce
    frames = []
    for s in range(n_series):
        q = [20 + 10 * ((i + s) % 7 == 0) + (i % 7) for i in range(length)]
        frames.append(sales_frame(spark, q, store_id=s + 1, product_id=s + 1, first_id=1 + s * 1000))
    sales = reduce(lambda a, b: a.unionByName(b), frames)
    split = train_validation_split(training_sequences(feature_table(sales)))
    means, scales, tm, ts = scaler_arrays(fit_scalers(split.filter(F.col("split") == "train")).collect())
    return sales, apply_scalers(split, means, scales, tm, ts), (means, scales, tm, ts)


def test_training_loss_falls_best_epoch_law_and_save_load(spark):
    sales, scaled, (means, scales, tm, ts) = planted_samples(spark)
    model = train_lstm(spark, scaled, means, scales, tm, ts, seed=7, max_epochs=12, hidden=8)
    h = model.history
    assert h[-1]["train_loss"] < h[0]["train_loss"]
    best = [r for r in h if r["best"]]
    assert len(best) == 1
    lowest = min(r["val_loss"] for r in h)
    assert best[0]["val_loss"] == lowest and best[0]["epoch"] == min(r["epoch"] for r in h if r["val_loss"] == lowest)
    if len(h) < 12:
        assert h[-1]["epoch"] == best[0]["epoch"] + 7
    path = fresh_path(spark, "test-model")
    save_model(spark, model, path)
    restored = load_model(spark, path)
    assert all(r["values_equal"] for r in compare_artefacts(spark, model, restored).collect())
    x = np.random.default_rng(0).normal(size=(5, 14, 8))
    assert np.array_equal(model.predict_raw(x), restored.predict_raw(x))


def test_training_does_not_depend_on_partitioning(spark):
    _, scaled, (means, scales, tm, ts) = planted_samples(spark, 2, 50)
    a = train_lstm(spark, scaled.repartition(1), means, scales, tm, ts, seed=3, max_epochs=3, hidden=6)
    b = train_lstm(spark, scaled.repartition(5), means, scales, tm, ts, seed=3, max_epochs=3, hidden=6)
    assert np.allclose(a.weights, b.weights, rtol=1e-5, atol=1e-6)


def test_prediction_independent_of_batching(spark):
    sales, scaled, (means, scales, tm, ts) = planted_samples(spark, 2, 60)
    model = train_lstm(spark, scaled, means, scales, tm, ts, seed=1, max_epochs=2, hidden=6)
    samples = training_sequences(feature_table(sales)).select("target_id", "x")
    one = {r["target_id"]: r["prediction"] for r in predict_sequences(samples.repartition(1), model).collect()}
    many = {r["target_id"]: r["prediction"] for r in predict_sequences(samples.repartition(7), model).collect()}
    assert one.keys() == many.keys()
    assert all(abs(one[k] - many[k]) <= 1e-5 * max(1.0, abs(one[k])) for k in one)


def test_seasonal_continues_linear_weekly_series():
    days = np.arange(19000, 19140)
    pattern = np.array([0, 3, 1, 4, 1, 5, 9], dtype=float)
    y = 50 + 0.3 * (days - days[0]) + pattern[days % 7]
    future, yhat, lower, upper = fit_and_forecast(days, y, 7)
    truth = 50 + 0.3 * (future - days[0]) + pattern[future % 7]
    assert np.all(np.abs(yhat - truth) <= 0.05 * np.abs(truth))
    assert np.all(lower <= yhat) and np.all(yhat <= upper)


def test_seasonal_constant_and_two_rows(spark):
    sales = sales_frame(spark, [12] * 30, store_id=1).unionByName(sales_frame(spark, [4, 6], store_id=2, product_id=2, first_id=100))
    out = seasonal_forecast(sales, 7).collect()
    const = [r for r in out if r["store_id"] == 1]
    assert len(const) == 7 and all(abs(r["yhat"] - 12) <= 0.6 for r in const)
    assert len([r for r in out if r["store_id"] == 2]) == 7
    assert all(r["yhat_lower"] <= r["yhat"] <= r["yhat_upper"] for r in out)


def test_fallback_bounds(spark):
    requests = spark.createDataFrame([(1, 1), (2, 2), (-1, 3)], "product_id bigint, store_id bigint")
    sales = sales_frame(spark, [50], store_id=2, product_id=2)
    out = short_history_forecast(requests, sales, dt.date(2024, 5, 1), 7, 42).collect()
    none = [r for r in out if r["store_id"] == 1]
    one = [r for r in out if r["store_id"] == 2]
    assert len(none) == len(one) == 7 and not [r for r in out if r["store_id"] == 3]
    assert all(r["yhat_lower"] == 6 and r["yhat_upper"] == 14 and 8 <= r["yhat"] <= 12 for r in none)
    assert all(r["yhat_lower"] == 30 and r["yhat_upper"] == 70 and 40 <= r["yhat"] <= 60 for r in one)
    assert min(r["ds"] for r in out) == dt.date(2024, 5, 1)
    again = short_history_forecast(requests, sales, dt.date(2024, 5, 1), 7, 42).collect()
    assert sorted(map(tuple, out)) == sorted(map(tuple, again))


def forest_input(spark):
    rng = np.random.default_rng(5)
    rows = [(i, float(rng.normal(20, 3)), 2.0, float(rng.normal(20, 3)), float(rng.normal(20, 3)), 20.0)
            for i in range(1, 1200)]
    rows.append((5000, 2000.0, 2.0, 20.0, 20.0, 20.0))
    rows += [(6000, 5.0, 1.0, 5.0, 5.0, 5.0), (6001, 5.0, 1.0, 5.0, 5.0, 5.0)]
    return spark.createDataFrame(rows, "id bigint, total_quantity double, avg_price double, lag_1 double, "
                                       "lag_7 double, rolling_mean_7 double")


def test_forest_laws(spark):
    rows = forest_input(spark)
    out = {r["id"]: r for r in isolation_forest(spark, rows, seed=42).collect()}
    flagged = sum(r["forest_flag"] for r in out.values())
    # Strictly above the interpolated 95th percentile leaves ceil(0.05 (N - 1)) rows at most.
    assert flagged <= math.ceil(0.05 * (len(out) - 1))
    assert out[5000]["forest_flag"]
    assert out[6000]["score"] == out[6001]["score"]
    assert all(0 < r["score"] < 1 for r in out.values())
    again = {r["id"]: r["score"] for r in isolation_forest(spark, rows.repartition(7), seed=42).collect()}
    assert all(again[k] == out[k]["score"] for k in out)


def test_intervals_hold_four_of_five_held_out_days(data_root):
    """Weeks that the fit has not seen, of every series, at several places of its history."""
    import pandas as pd
    sales = pd.read_parquet(f"{data_root}/sf0.1/daily_sales.parquet").dropna(subset=["total_quantity"])
    sales["day"] = (pd.to_datetime(sales["sale_date"]) - pd.Timestamp("1970-01-01")).dt.days
    within = []
    for _, series in sales.sort_values("day").groupby(["product_id", "store_id"]):
        day, sold = series["day"].to_numpy(), series["total_quantity"].to_numpy(float)
        for cut in day[-1] - np.array([7, 120] if len(day) > 400 else [7]):
            seen, next_week = day <= cut, (day > cut) & (day <= cut + 7)
            if len(day) >= 15 and next_week.any():
                _, _, low, high = fit_and_forecast(day[seen], sold[seen], 7, int(cut))
                at = day[next_week] - cut - 1
                within.extend((low[at] <= sold[next_week]) & (sold[next_week] <= high[at]))
    assert len(within) > 1000 and 0.75 <= np.mean(within) <= 0.85


def test_forecast_starts_after_a_day_without_quantity(spark):
    sales = sales_frame(spark, [5] * 20).withColumn("total_quantity", F.when(F.col("id") < 20, F.col("total_quantity")))
    assert seasonal_forecast(sales, 3).agg(F.min("ds")).first()[0] == dt.date(2024, 1, 21)


def test_larger_tables_are_spread_over_more_tasks(spark):
    from tillcast.session import spread
    table = spark.range(10_000)
    few, many = spread(table, spark, "id"), spread(table, spark, "id", rows_per_task=100)
    assert few.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism and many.rdd.getNumPartitions() == 100
