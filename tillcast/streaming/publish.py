"""Encoding stored sale lines as topic messages and publishing them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def iso_local(ts: F.Column) -> F.Column:
    """ISO local date-time; the microseconds appear only when they are not zero."""
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.date_format(ts, "SSSSSS")
    return F.when(frac == "000000", base).otherwise(F.concat(base, F.lit("."), frac))


def encode_transactions(transactions: DataFrame) -> DataFrame:
    """One unkeyed JSON message per line: integers, price with 2 decimals, ISO time."""
    body = F.to_json(F.struct(
        F.col("product_id").cast("int").alias("product_id"),
        F.col("store_id").cast("bigint").alias("store_id"),
        F.col("quantity").cast("int").alias("quantity"),
        F.col("price").cast("decimal(10,2)").alias("price"),
        iso_local(F.col("timestamp")).alias("timestamp")))
    return transactions.select("transaction_id", body.alias("value"))


def publish_transactions(encoded: DataFrame, fmt: str, options: dict) -> None:
    """Write the messages to a sink: ``kafka`` with ``topic`` and servers, or a file format."""
    out = encoded.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value")) \
        if fmt == "kafka" else encoded
    out.write.format(fmt).options(**options).mode("append" if fmt == "kafka" else "overwrite").save()
