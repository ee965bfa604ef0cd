"""Alerts for unusual sale lines on the topic."""

import statistics

from pyspark.sql import functions as F

from tillcast.plans import jobs
from tillcast.schemas import MESSAGES
from tillcast.session import fresh_path
from tillcast.streaming import alerts, decode, source


def test_alerts_equal_one_batch_over_all_records(spark, sf01):
    lines, messages = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("pos_transactions", "pos_messages"))
    stored = {}
    for r in lines.select("store_id", "quantity").collect():
        stored.setdefault(r.store_id, []).append(r.quantity)
    want = {}
    for r in decode.decode_transactions(messages).collect():
        usual = stored.get(r.store_id, [])
        spread = statistics.stdev(usual) if len(usual) > 1 else 0
        score = (r.quantity - statistics.mean(usual)) / spread if spread else 0
        if abs(score) > 2:
            want[r.partition, r.offset] = (r.quantity, round(score, 9), "Critical" if abs(score) > 3 else "High")

    topic, path, checkpoint = (fresh_path(spark, n) for n in ("topic", "alerts", "alerts-checkpoint"))
    half = F.col("offset") % 2 == 0
    messages.filter(half).repartition(3).write.parquet(topic)
    run = lambda known: alerts.stream_sale_alerts(source.stream_source(spark, "parquet", path=topic, max_per_trigger=1), known, path, checkpoint)
    run(lines)
    messages.filter(~half).repartition(2).write.mode("append").parquet(topic)
    for _ in range(2):  # lines stored meanwhile change nothing, and a restart without new records adds nothing
        run(lines.withColumn("quantity", F.lit(1)))
        got = alerts.read_alerts(spark, path).collect()
        assert len(got) == len(want) > 0
        assert {(r.partition, r.offset): (r.quantity, round(r.z_score, 9), r.severity) for r in got} == want


def test_stores_without_usual_quantities_raise_no_alert(spark):
    lines = spark.createDataFrame([(1, 5), (2, 5), (2, 5), (3, 5), (3, 7), (3, None)], "store_id long, quantity int")
    row, = alerts.usual_quantities(lines).collect()
    assert (row.store_id, row["mean"]) == (3, 6.0) and abs(row.deviation - 2 ** 0.5) < 1e-12
    found = alerts.unusual_lines(spark.createDataFrame([(1, 99), (2, 99), (3, 99), (3, 8)], lines.schema), alerts.usual_quantities(lines))
    assert [(r.store_id, r.quantity, r.severity) for r in found.collect()] == [(3, 99, "Critical")]


def test_alerts_of_a_topic_in_a_folder_of_files(spark):
    root = fresh_path(spark, "tables")
    spark.createDataFrame([(3, 5), (3, 7)], "store_id long, quantity int").write.parquet(f"{root}/pos_transactions.parquet")
    # messages made up for the test
    sold = '{"product_id": 9, "store_id": 3, "quantity": %d, "price": 1.5, "timestamp": "2016-01-23T07:00:00"}'
    rows = [("sales", 0, i, None, 0, None, (sold % n).encode()) for i, n in enumerate((6, 99, 7, 9))]
    spark.createDataFrame(rows, MESSAGES).repartition(2).write.parquet(f"{root}/pos_messages.parquet")
    found = jobs.stream_sale_alerts(spark, root).collect()
    assert sorted((r.offset, r.quantity, r.severity) for r in found) == [(1, 99, "Critical"), (3, 9, "High")]


def test_topic_without_files_raises_no_alert(spark, tmp_path):
    spark.createDataFrame([(3, 5), (3, 7)], "store_id long, quantity int").write.parquet(f"{tmp_path}/pos_transactions.parquet")
    (tmp_path / "pos_messages.parquet").mkdir()
    found = jobs.stream_sale_alerts(spark, str(tmp_path))
    assert found.count() == 0 and found.columns[-2:] == ["z_score", "severity"]
