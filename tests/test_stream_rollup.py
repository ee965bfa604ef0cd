"""Stream rollup: micro-batches, late lines, rejects and restarts against a batch rollup."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tillcast.operators.rollup import rollup_lines
from tillcast.plans import stream_rollup
from tillcast.schemas import MESSAGES
from tillcast.session import fresh_path
from tillcast.streaming import decode, source


def _line(product, store, qty, price, ts):
    return json.dumps({"product_id": product, "store_id": store, "quantity": qty, "price": price,
                       "timestamp": ts}).encode()


# Sale messages made up for the test, landed as one file per arrival. The second file
# carries a line for the first file's day, a repeated line and records that fail decoding.
ARRIVALS = [
    [_line(1, 10, 2, 3.25, "2016-01-04T09:00:00"), _line(1, 10, 1, 3.30, "2016-01-04T18:30:00"),
     _line(2, 10, 5, 1.10, "2016-01-05T08:00:00"), _line(1, 11, 4, 2.00, "2016-01-05T23:59:59.999999")],
    [_line(1, 10, 3, 3.20, "2016-01-04T20:00:00"), _line(1, 10, 3, 3.20, "2016-01-04T20:00:00"),
     b'{"product_id": 1, "store_id": 10', None, _line(2, 10, -1, 1.10, "2016-01-05T12:00:00")],
    [_line(3, 12, 7, 0.99, "2016-01-06T00:00:00"), _line(2, 10, 2, 1.15, "2016-01-05T07:00:00")],
]


def _land(spark, folder, index):
    rows = [("sales", 0, index * 100 + i, dt.datetime(2016, 1, 7), 0, None, v)
            for i, v in enumerate(ARRIVALS[index])]
    spark.createDataFrame(rows, MESSAGES).coalesce(1).write.parquet(f"{folder}/arrival={index}")


def _run(spark, topic, paths):
    stream = source.stream_source(spark, "parquet", {"recursiveFileLookup": "true"}, path=topic,
                                  max_per_trigger=1)
    return stream_rollup.stream_daily_rollup(stream, *paths)


def _expected(spark, topic):
    messages = spark.read.schema(MESSAGES).option("recursiveFileLookup", "true").parquet(topic)
    return rollup_lines(decode.decode_transactions(messages))


def _same(actual, expected):
    assert actual.count() == expected.count()
    assert actual.exceptAll(expected).count() == 0 and expected.exceptAll(actual).count() == 0


def test_micro_batches_roll_up_late_lines(spark):
    topic = fresh_path(spark, "topic")
    for i in range(len(ARRIVALS)):
        _land(spark, topic, i)
    paths = [fresh_path(spark, n) for n in ("lines", "rejects", "sales", "ckpt")]
    progress = _run(spark, topic, paths)
    assert len(progress) == 3
    rolled = stream_rollup.rolled_days(spark, paths[2])
    _same(rolled, _expected(spark, topic))
    day4 = rolled.filter((F.col("product_id") == 1) & (F.col("store_id") == 10)).first()
    assert day4["total_quantity"] == 2 + 1 + 3 + 3
    assert spark.read.parquet(paths[1]).count() == 2
    ids = spark.read.parquet(paths[2]).select("id")
    assert ids.count() == ids.distinct().count() == rolled.count()


def test_restart_adds_new_arrivals_once(spark):
    topic = fresh_path(spark, "topic")
    paths = [fresh_path(spark, n) for n in ("lines", "rejects", "sales", "ckpt")]
    _land(spark, topic, 0)
    _land(spark, topic, 1)
    _run(spark, topic, paths)
    assert _run(spark, topic, paths) == []
    _land(spark, topic, 2)
    assert [n for _, n in _run(spark, topic, paths)] == [2]
    _same(stream_rollup.rolled_days(spark, paths[2]), _expected(spark, topic))


def test_reroll_reads_only_touched_dates(spark):
    topic = fresh_path(spark, "topic")
    for i in range(len(ARRIVALS)):
        _land(spark, topic, i)
    paths = [fresh_path(spark, n) for n in ("lines", "rejects", "sales", "ckpt")]
    _run(spark, topic, paths)
    day = dt.date(2016, 1, 5)
    lines = stream_rollup.lines_of_dates(spark, paths[0], [day])
    assert lines.inputFiles() and all("line_date=2016-01-05" in f for f in lines.inputFiles())
    assert lines.count() == 4
