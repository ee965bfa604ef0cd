"""Message decoding, rejects, publishing round trip and restartable stream appends."""

import datetime as dt
import decimal
import os
import time

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tillcast.plans import jobs
from tillcast.schemas import MESSAGES
from tillcast.session import fresh_path
from tillcast.streaming import decode, publish, sink, source


def messages(spark, values):
    rows = [("sales", 0, i, dt.datetime(2024, 1, 1), 0, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGES)


# Messages made up for the test, one per validation rule.
SAMPLES = [
    b'{"product_id": 9, "store_id": 3, "quantity": 6, "price": 36.93, "timestamp": "2016-01-23T07:00:00.619679"}',
    b'{"product_id": 9, "store_id": 3, "quan',
    b'{"product_id": 9, "store_id": 3, "price": 1.5, "timestamp": "2016-01-23T07:00:00"}',
    b'{"product_id": 9, "store_id": 3, "quantity": 2, "price": 1.5, "timestamp": "2016-01-23T07:00:00"}',
    b'{"product_id": 9, "store_id": null, "quantity": 2, "price": 1.5, "timestamp": "2016-01-23T07:00:00"}',
    b'{"product_id": 9, "store_id": 3, "quantity": "4", "price": "12,50", "timestamp": "2016-01-23T07:00:00"}',
    b'\xff\xfe{"product_id": 1}',
    b'not json: 2016-01-23T07:00:00',
    b'{\n  "timestamp": "2016-01-23T07:00:01",\n  "price": "3.455", "quantity": "4",\n'
    b'  "store_id": 12, "product_id": 1, "note": "caf\xc3\xa9"\n}',
    None,
]


def test_reasons_and_valid_rows(spark):
    df = messages(spark, SAMPLES)
    reasons = {r["offset"]: r["reason"] for r in decode.rejected_messages(df).collect()}
    assert reasons == {1: "not_json", 2: "missing_field", 4: "null_field", 5: "bad_value", 6: "not_utf8",
                       7: "not_json", 9: "not_json"}
    valid = {r["offset"]: r for r in decode.decode_transactions(df).collect()}
    assert set(valid) == {0, 3, 8}
    assert valid[3]["timestamp"] == dt.datetime(2016, 1, 23, 7, 0, 0)
    assert valid[0]["price"] == decimal.Decimal("36.93")
    assert valid[8]["price"] == decimal.Decimal("3.46") and valid[8]["quantity"] == 4 and valid[8]["store_id"] == 12


def test_every_record_is_in_exactly_one_output(spark, sf01):
    df = spark.read.parquet(f"{sf01}/pos_messages.parquet")
    good = decode.decode_transactions(df).select("partition", "offset")
    bad = decode.rejected_messages(df).select("partition", "offset")
    assert good.count() + bad.count() == df.count()
    assert good.join(bad, ["partition", "offset"]).count() == 0


def test_published_values_decode_back(spark, sf01):
    tx = spark.read.parquet(f"{sf01}/pos_transactions.parquet")
    encoded = publish.encode_transactions(tx)
    as_messages = encoded.select(F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                                 F.col("transaction_id").alias("offset"),
                                 F.lit(None).cast("timestamp_ntz").alias("timestamp"),
                                 F.lit(0).alias("timestampType"), F.lit(None).cast("binary").alias("key"),
                                 F.col("value").cast("binary").alias("value"))
    back = decode.decode_transactions(as_messages).select(
        F.col("offset").alias("transaction_id"), "product_id", "store_id", "quantity", "price", "timestamp")
    assert back.count() == tx.count()
    assert back.exceptAll(tx).count() == 0


def test_stream_restart_adds_no_duplicates(spark, sf01):
    table, rejects, ckpt = (fresh_path(spark, n) for n in ("tx", "rej", "ckpt"))
    stream = source.stream_source(spark, "parquet", {"pathGlobFilter": "pos_messages.parquet"}, path=sf01)
    counts = sink.stream_append(stream, table, rejects, ckpt)
    again = sink.stream_append(source.stream_source(spark, "parquet", {"pathGlobFilter": "pos_messages.parquet"},
                                                    path=sf01), table, rejects, ckpt)
    assert again == []
    stored = sink.read_appended(spark, table)
    batch = decode.decode_transactions(spark.read.parquet(f"{sf01}/pos_messages.parquet"))
    assert stored.count() == batch.count() == sum(n for _, n in counts)
    assert stored.exceptAll(batch).count() == 0


def test_replayed_batch_replaces_its_own_rows(spark):
    table = fresh_path(spark, "tx")
    df = decode.decode_transactions(messages(spark, SAMPLES[:1]))
    sink.write_batch(df, table, "a", 0)
    sink.write_batch(df, table, "a", 0)
    assert sink.read_appended(spark, table).count() == 1


def test_streams_keep_rows_stored_before(spark, sf01):
    table, rejects = fresh_path(spark, "tx"), fresh_path(spark, "rej")
    old = decode.decode_transactions(messages(spark, SAMPLES[:1]))
    old.write.parquet(table)
    total = 1
    for name in ("first", "second"):  # the second stream starts from a checkpoint of its own
        stream = source.stream_source(spark, "parquet", {"pathGlobFilter": "pos_messages.parquet"}, path=sf01)
        total += sum(n for _, n in sink.stream_append(stream, table, rejects, fresh_path(spark, name)))
        assert sink.read_appended(spark, table).count() == total


def test_only_one_strict_json_object_is_valid(spark):
    good = '{"product_id": 9, "store_id": 3, "quantity": 6, "price": 1e1, "timestamp": "2016-01-23T07:00:00"}'
    # deliberately broken variants of a valid message
    broken = [good + " tail", good + good, good + ", " + good, good.replace('"', "'"), good.replace("6,", '" 6 ",', 1),
              good.replace("1e1", '"1e1"'), good + "]", good + "]x", good + "],[", good + '],{"end of message": "x"}',
              f"[{good}]", f"{good}, {{}}"]
    got = decode.classify(messages(spark, [m.encode() for m in [good, *broken]])).orderBy("offset").collect()
    assert [r.reason for r in got] == [None, *["not_json"] * 4, "bad_value", "bad_value", *["not_json"] * 6]
    assert got[0]["_price"] == decimal.Decimal("10.00")


def test_stream_rejects_text_after_the_object(spark):
    good = b'{"product_id": 9, "store_id": 3, "quantity": 6, "price": 1.5, "timestamp": "2016-01-23T07:00:00"}'
    topic, table, rejects = (fresh_path(spark, n) for n in ("topic", "tx", "rej"))
    messages(spark, [good, good + b"]", good + b"]x", good + b"],["]).write.parquet(topic)  # deliberately broken
    sink.stream_append(source.stream_source(spark, "parquet", path=topic), table, rejects, fresh_path(spark, "ckpt"))
    assert [r.offset for r in sink.read_appended(spark, table).collect()] == [0]
    assert {(r.offset, r.reason) for r in spark.read.parquet(rejects).collect()} == {(i, "not_json") for i in (1, 2, 3)}


def test_topic_in_a_folder_of_files_is_exposed_whole(spark):
    root = fresh_path(spark, "tables")
    topic = messages(spark, SAMPLES)
    topic.repartition(3).write.parquet(f"{root}/pos_messages.parquet")
    got = jobs.stream_source(spark, root)
    assert got.columns == topic.columns
    assert got.count() == len(SAMPLES) and got.exceptAll(topic).count() == 0


def test_valid_lines_of_a_topic_in_a_folder_are_appended(spark):
    root = fresh_path(spark, "tables")
    messages(spark, SAMPLES).repartition(3).write.parquet(f"{root}/pos_messages.parquet")
    assert sorted(r.offset for r in jobs.stream_append(spark, root).collect()) == [0, 3, 8]


def test_topics_named_by_a_path_pattern_are_appended_whole(spark):
    root = fresh_path(spark, "tables")
    for i, name in enumerate(("north", "south")):
        messages(spark, SAMPLES).withColumn("partition", F.lit(i)).write.parquet(f"{root}/{name}/pos_messages.parquet")
    got = jobs.stream_append(spark, f"{root}/{{north,south}}")
    assert sorted((r.partition, r.offset) for r in got.collect()) == [(p, o) for p in (0, 1) for o in (0, 3, 8)]


def test_missing_topic_is_an_error(spark):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        jobs.stream_source(spark, fresh_path(spark, "nothing"))


def test_restart_appends_files_with_old_dates(spark, tmp_path):
    topic, table, checkpoint = str(tmp_path / "topic"), fresh_path(spark, "tx"), fresh_path(spark, "ckpt")
    for count, age_days in ((3, 0), (6, 30)):
        seen = {p.name for p in tmp_path.glob("topic/*.parquet")}
        messages(spark, SAMPLES).coalesce(1).write.mode("append").parquet(topic)
        for path in tmp_path.glob("topic/*.parquet"):
            if path.name not in seen:
                os.utime(path, (time.time() - age_days * 86400,) * 2)
        stream = source.stream_source(spark, "parquet", path=topic)
        sink.stream_append(stream, table, fresh_path(spark, "rejects"), checkpoint)
        assert sink.read_appended(spark, table).count() == count
