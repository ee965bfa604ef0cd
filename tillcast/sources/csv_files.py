"""Header CSV files: the history exports and report exports.

Schemas are declared, never inferred: inference costs a full extra pass over the
files and would turn StateHoliday's '0' into a number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillcast.schemas import STORE_DAYS, STORE_INFO

CSV_OPTIONS = {"header": "true", "dateFormat": "yyyy-MM-dd", "nullValue": "", "emptyValue": ""}


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.options(**CSV_OPTIONS, mode="FAILFAST").schema(schema).csv(path)


def csv_scan(spark: SparkSession, history_path: str, stores_path: str) -> tuple[DataFrame, DataFrame]:
    """The daily history and the store attribute files as typed rows."""
    return read_csv(spark, history_path, STORE_DAYS), read_csv(spark, stores_path, STORE_INFO)


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write with a header, dates as YYYY-MM-DD and nulls as empty fields; a rerun replaces the folder."""
    writer = df.write.mode("overwrite").options(**CSV_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
