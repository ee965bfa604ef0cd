"""Alerts for sale lines of unusual quantity, raised as they arrive on the topic.

What is usual for a store is computed once, from the lines stored when the job first starts, and kept beside its
checkpoint. So neither micro-batches nor restarts nor lines stored meanwhile change an alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from tillcast.functions.labels import severity
from tillcast.sources.copies import current_copy, read_copy, replace_copy
from tillcast.streaming.decode import SALE_LINES, decode_transactions
from tillcast.streaming.sink import read_appended, stream_name, write_batch

UNUSUAL = 2
USUAL = StructType([StructField("store_id", LongType()), StructField("mean", DoubleType()), StructField("deviation", DoubleType())])
ALERTS = f"{SALE_LINES}, z_score double, severity string"


def usual_quantities(lines: DataFrame) -> DataFrame:
    """Mean and sample deviation of a store's line quantities, for stores whose quantities differ.

    Sums of whole numbers give the same result in whatever order tasks finish.
    """
    units = F.col("quantity").cast("decimal(12,0)")
    n, total, squares = F.col("n").cast("decimal(18,0)"), F.col("total"), F.col("squares")
    spread = (n * squares - total * total).cast("double") / (F.col("n").cast("double") * (F.col("n") - 1))
    return (lines.groupBy("store_id")
            .agg(F.count("quantity").alias("n"), F.sum(units).cast("decimal(19,0)").alias("total"),
                 F.sum((units * units).cast("decimal(20,0)")).cast("decimal(20,0)").alias("squares"))
            .filter("n > 1").select("store_id", (total.cast("double") / F.col("n")).alias("mean"), F.sqrt(spread).alias("deviation"))
            .filter("deviation > 0"))


def unusual_lines(lines: DataFrame, usual: DataFrame) -> DataFrame:
    """Sale lines more than two deviations from the store's mean quantity, with score and severity."""
    score = (F.col("quantity") - F.col("mean")) / F.col("deviation")
    return (lines.join(usual, "store_id").withColumn("z_score", score).filter(F.abs("z_score") > UNUSUAL)
            .select(*lines.columns, "z_score", severity(F.col("z_score")).alias("severity")))


def stream_sale_alerts(stream: DataFrame, stored_lines: DataFrame, alerts_path: str, checkpoint: str,
                       available_now: bool = True) -> None:
    """Append an alert to ``alerts_path`` for every valid message of unusual quantity.

    Each micro-batch has a folder of its own, which a repeated one replaces, so a restart neither loses nor repeats alerts.
    """
    spark, usual_path = stream.sparkSession, f"{checkpoint.rstrip('/')}-usual"
    if current_copy(spark, usual_path) is None:
        replace_copy(usual_quantities(stored_lines), usual_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        usual = read_copy(batch.sparkSession, usual_path, USUAL)
        write_batch(unusual_lines(decode_transactions(batch), usual), alerts_path, stream_name(checkpoint), batch_id)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    writer.start().awaitTermination()


def read_alerts(spark, alerts_path: str) -> DataFrame:
    """All alerts raised so far."""
    return read_appended(spark, alerts_path, ALERTS)
