"""Stream rollup: sale messages rolled into the daily sales table as they arrive.

Each micro-batch is decoded once. Its valid lines are appended to a lines table
partitioned by sale date and batch id, and its rejects to a rejects table. Every
sale date the batch touches is then re-rolled from all stored lines of that date
and upserted into the sales table, so a message that arrives days late updates
its own day: no line is dropped behind a watermark, and the state is the lines
table itself rather than an in-memory store that grows with every key.

Replays are harmless. A batch re-run after a failure overwrites the same
(date, batch) partitions with the same lines and re-rolls the same dates, which
replaces the same keys with the same totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators.rollup import ROLLUP_KEY, rollup_lines
from tillcast.plans.sales_refresh import upsert_into
from tillcast.sources.sales_table import read_sales
from tillcast.streaming.decode import classify, decoded_rows, rejected_rows
from tillcast.streaming.sink import BATCH_COL, STREAM_COL, stream_name, write_batch

LINE_DATE = "line_date"


def append_lines(lines: DataFrame, lines_path: str, stream: str, batch_id: int) -> None:
    """Write one batch's lines under (line_date, stream, batch id); a replay replaces its own folders."""
    (lines.withColumn(LINE_DATE, F.to_date("timestamp"))
     .withColumn(STREAM_COL, F.lit(stream)).withColumn(BATCH_COL, F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(LINE_DATE, STREAM_COL, BATCH_COL).parquet(lines_path))


def lines_of_dates(spark: SparkSession, lines_path: str, dates: list) -> DataFrame:
    """Every stored line of the given sale dates.

    Only those dates' folders are listed and read, so the cost of a batch follows
    the dates it touches, not the number of batches stored so far.
    """
    folders = [f"{lines_path}/{LINE_DATE}={d.isoformat()}" for d in dates]
    return (spark.read.option("basePath", lines_path).parquet(*folders)
            .filter(F.col(LINE_DATE).isin(dates)).drop(LINE_DATE, STREAM_COL, BATCH_COL))


def stream_daily_rollup(stream: DataFrame, lines_path: str, rejects_path: str, sales_path: str,
                        checkpoint: str, available_now: bool = True,
                        processing_time: str | None = None) -> list[tuple[int, int]]:
    """Run the stream rollup; returns (batch id, sale dates re-rolled) per micro-batch.

    ``available_now`` drains what the source holds and stops; otherwise the query runs
    until stopped, one batch per ``processing_time`` interval (such as ``"1 hour"``).

    Only the batch's distinct sale dates reach the driver, one value per calendar
    day, to prune the lines scan; the lines and totals stay on the executors.
    """
    progress: list[tuple[int, int]] = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        classified = classify(batch).persist()
        valid = decoded_rows(classified)
        append_lines(valid, lines_path, stream_name(checkpoint), batch_id)
        write_batch(rejected_rows(classified), rejects_path, stream_name(checkpoint), batch_id)
        dates = [r[0] for r in valid.select(F.to_date("timestamp")).distinct().collect()]
        classified.unpersist()
        if dates:
            upsert_into(spark, sales_path, rollup_lines(lines_of_dates(spark, lines_path, dates)))
        progress.append((batch_id, len(dates)))

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    writer.start().awaitTermination()
    return progress


def rolled_days(spark: SparkSession, sales_path: str) -> DataFrame:
    """The sales table's rollup columns, keyed by product, store and date."""
    return read_sales(spark, sales_path).select(
        F.col("product_id").cast("int").alias("product_id"), *ROLLUP_KEY[1:], "total_quantity",
        "total_revenue", "avg_price")
