"""Reading stored tables, in series order where the models need it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def table_scan(sales: DataFrame) -> DataFrame:
    """Model inputs of the sales table ordered by product, store, date and id.

    Only five columns reach the Parquet reader; the global order is a range
    exchange plus local sorts, never a single-partition sort.
    """
    return (sales.select("sale_date", "product_id", "store_id", "total_quantity", "avg_price", "id")
            .orderBy("product_id", "store_id", "sale_date", "id")
            .drop("id"))


TABLE_SCAN_SQL = """
SELECT sale_date, product_id, store_id, total_quantity, avg_price FROM daily_sales
ORDER BY product_id, store_id, sale_date, id
"""


def create_tables(spark: SparkSession, locations: dict[str, str]) -> dict[str, bool]:
    """Create the empty transactions, sales, predictions and anomalies tables where absent.

    ``locations`` maps table names to folders; existing tables are left untouched.
    Returns, per table, whether it was created by this call.
    """
    from tillcast.schemas import ANOMALIES, PREDICTIONS, SALES, TRANSACTIONS
    from tillcast.session import path_exists
    from tillcast.sources.sales_table import conform, write_sales
    schemas = {"transactions": TRANSACTIONS, "daily_sales": SALES, "predictions": PREDICTIONS,
               "anomalies": ANOMALIES}
    created = {}
    for name, path in locations.items():
        exists = path_exists(spark, path)
        if not exists and name == "daily_sales":
            write_sales(spark, conform(spark.createDataFrame([], SALES)), path)
        elif not exists:
            spark.createDataFrame([], schemas[name]).write.parquet(path)
        created[name] = not exists
    return created
