"""Copies of the sales and anomaly tables in a second store.

The target is given as a format and options, so the same code writes a JDBC
database (``format='jdbc'`` with ``url`` and ``dbtable``; ``truncate`` keeps the
table definition and ``batchsize`` sets rows per round trip) or a file table
(``path``), whose files have Spark's usual sizes and whose content changes all at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.sources.copies import current_copy, read_copy, replace_copy

REPLICA_SALES_COLUMNS = ["sale_date", "store_id", "product_id", "total_quantity", "total_revenue",
                         "lag_1", "lag_7", "rolling_mean_7", "avg_price", "promo_flag", "day_of_week"]


def _batched(writer, fmt: str, batch_size: int):
    if fmt == "jdbc":
        return writer.option("truncate", "true").option("batchsize", str(batch_size))
    return writer


def ensure_table(spark: SparkSession, schema: StructType, fmt: str, options: dict) -> None:
    """Create the target table empty if it does not exist yet."""
    empty = spark.createDataFrame([], schema)
    if fmt == "parquet":
        if current_copy(spark, options["path"]) is None:
            replace_copy(empty, options["path"])
        return
    empty.write.format(fmt).options(**options).mode("ignore").save()


def replace_table(df: DataFrame, fmt: str, options: dict, batch_size: int) -> None:
    """Empty the target and load ``df``: a file table in one switch, a database in batches."""
    if fmt == "parquet":
        replace_copy(df, options["path"])
        return
    _batched(df.write.format(fmt).options(**options).mode("overwrite"), fmt, batch_size).save()


def read_table(spark: SparkSession, fmt: str, options: dict, schema: StructType) -> DataFrame:
    if fmt == "parquet":
        return read_copy(spark, options["path"], schema)
    reader = spark.read.format(fmt).options(**options)
    if fmt != "jdbc":
        reader = reader.schema(schema)
    return reader.load()


def replica_sales_rows(sales: DataFrame, schema: StructType) -> DataFrame:
    """The eleven replica columns of every row; a column missing from the source is null."""
    types = {f.name: f.dataType for f in schema.fields}
    return sales.select(*[(F.col(c) if c in sales.columns else F.lit(None)).cast(types[c]).alias(c)
                          for c in REPLICA_SALES_COLUMNS])


def top_flagged_anomalies(log: DataFrame, n: int, copied_at) -> DataFrame:
    """The ``n`` flagged rows with the highest signed z (nulls first, ties by lower id)."""
    top = log.filter(F.col("anomaly_flag")).orderBy(F.col("z_score").desc_nulls_first(), F.col("id").asc()).limit(n)
    return top.select(F.col("id").alias("source_id"), "store_id", "product_id", "anomaly_flag", "z_score",
                      F.lit(copied_at).cast("timestamp_ntz").alias("detected_at"))


REPLICATE_TOP_ANOMALIES_SQL = """
SELECT id AS source_id, store_id, product_id, anomaly_flag, z_score
FROM anomaly_log WHERE anomaly_flag
ORDER BY z_score DESC NULLS FIRST, id LIMIT 50000
"""

REPLICATE_SALES_SQL = """
SELECT sale_date, store_id, product_id, total_quantity, total_revenue,
       NULL::DECIMAL(10,2) AS lag_1, NULL::DECIMAL(10,2) AS lag_7, NULL::DECIMAL(10,2) AS rolling_mean_7,
       avg_price, promo_flag, day_of_week
FROM daily_sales
"""
