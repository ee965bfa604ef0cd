"""The daily sales table: a Parquet folder partitioned by sale month.

Monthly partitions let a rollup read and rewrite only the months it touches, with a few hundred
folders for years of history rather than one per day. Such a change is one dynamic partition
overwrite: Spark moves the new files into place after the job, so it may read the table it changes.

Replacing the whole table writes a second copy beside the first, and a small file then names the new one
as current (see ``sources.copies``), so a load that fails midway leaves the old content.

The column list is kept beside the data in a small file. Rows written before a column was added
read as null there, so adding a column rewrites no data.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tillcast.schemas import SALES, SALES_EXTRA_COLUMNS
from tillcast.session import has_parquet_files, read_small_file, write_small_file
from tillcast.sources.copies import current_copy, next_copy, switch_copy

MONTH = "sale_month"
COLUMNS_FILE = "_columns.json"
#: Months whose rows changed since the features were last refreshed; without the file, all of them.
CHANGES_FILE = "_changed_months.json"


def with_month(df: DataFrame) -> DataFrame:
    return df.withColumn(MONTH, F.date_format("sale_date", "yyyy-MM"))


def data_folder(spark: SparkSession, path: str) -> str:
    """The folder that holds the table's months: its current copy, or the table's own folder if it has no copies."""
    name = current_copy(spark, path)
    return f"{path}/{name}" if name else path


def table_columns(spark: SparkSession, path: str) -> StructType:
    """The table's columns; the declared ones while it is absent."""
    path = data_folder(spark, path)
    stored = read_small_file(spark, f"{path}/{COLUMNS_FILE}")
    if stored:
        return StructType.fromJson(json.loads(stored))
    if not has_parquet_files(spark, path):
        return SALES
    return StructType([f for f in spark.read.parquet(path).schema if f.name != MONTH])


def _save_columns(spark: SparkSession, folder: str, columns: StructType) -> None:
    write_small_file(spark, f"{folder}/{COLUMNS_FILE}", columns.json())


def changed_months(spark: SparkSession, path: str) -> list[str | None] | None:
    """Months with rows that changed since the features were last refreshed; None if that was never done."""
    stored = read_small_file(spark, f"{data_folder(spark, path)}/{CHANGES_FILE}")
    return None if stored is None else json.loads(stored)


def note_changes(spark: SparkSession, path: str, months: list[str | None]) -> None:
    """Remember that rows of ``months`` are about to change."""
    known = changed_months(spark, path)
    if known is not None:
        write_small_file(spark, f"{data_folder(spark, path)}/{CHANGES_FILE}", json.dumps(list({*known, *months})))


def features_refreshed(spark: SparkSession, path: str) -> None:
    """Remember that the stored features fit all rows."""
    write_small_file(spark, f"{data_folder(spark, path)}/{CHANGES_FILE}", "[]")


def table_months(spark: SparkSession, path: str) -> list[str | None]:
    """The months that the table holds, in order, null last; reads no column of the files."""
    found = [r[0] for r in _stored_rows(spark, path).select(MONTH).distinct().collect()]
    return sorted(found, key=lambda m: (m is None, m))


def _stored_rows(spark: SparkSession, path: str) -> DataFrame:
    schema, folder = StructType([*table_columns(spark, path), *StructType().add(MONTH, StringType())]), data_folder(spark, path)
    return spark.read.schema(schema).parquet(folder) if has_parquet_files(spark, folder) else spark.createDataFrame([], schema)


def read_sales(spark: SparkSession, path: str, months: list[str | None] | None = None) -> DataFrame:
    """The table's rows, of all ``months`` or only those listed (null: rows without a date).

    A table that is absent or holds no rows yet reads as empty.
    """
    rows = _stored_rows(spark, path)
    if months is not None:
        listed = F.col(MONTH).isin([m for m in months if m is not None])
        rows = rows.filter(listed | F.col(MONTH).isNull() if None in months else listed)
    return rows.drop(MONTH)


def write_sales(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Replace the whole table at once; ``df`` may read from it. If the write fails, the old content stays."""
    name = next_copy(spark, path)
    with_month(df).hint("rebalance", F.col(MONTH)).write.mode("overwrite").partitionBy(MONTH).parquet(f"{path}/{name}")
    _save_columns(spark, f"{path}/{name}", df.schema)
    switch_copy(spark, path, name)


def replace_months(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Overwrite the months present in ``df``, which may read from the table; other months stay as they are."""
    (with_month(df).hint("rebalance", F.col(MONTH)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(MONTH).parquet(data_folder(spark, path)))
    _save_columns(spark, data_folder(spark, path), df.schema)


def months_of(df: DataFrame) -> list[str | None]:
    """The distinct months of the rows' dates: one short text per calendar month reaches the driver."""
    return [r[0] for r in df.select(F.date_format("sale_date", "yyyy-MM")).distinct().collect()]


def add_columns(spark: SparkSession, path: str, columns=SALES_EXTRA_COLUMNS) -> list[str]:
    """Add each listed column that is absent, null in every row; repeatable.

    Returns the names added. Only the column list changes; no data is read or rewritten.
    """
    current = table_columns(spark, path)
    missing = [f for f in columns if f.name not in current.names]
    if missing:
        _save_columns(spark, data_folder(spark, path), StructType([*current, *missing]))
    return [f.name for f in missing]


def conform(df: DataFrame) -> DataFrame:
    """The table's full column set in its declared order and types; absent columns are null."""
    cols = []
    for f in SALES.fields:
        cols.append((F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name))
    return df.select(*cols)

