"""The tables of a folder holding one ``<name>.parquet`` per table."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillcast.sources.tables import read_parquet


class Tables:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_parquet(self.spark, self.path(name))

    @cached_property
    def daily_sales(self) -> DataFrame:
        return self.read("daily_sales")

    @cached_property
    def pos_transactions(self) -> DataFrame:
        return self.read("pos_transactions")

    @cached_property
    def pos_messages(self) -> DataFrame:
        return self.read("pos_messages")

    @cached_property
    def store_days(self) -> DataFrame:
        return self.read("store_days")

    @cached_property
    def store_info(self) -> DataFrame:
        return self.read("store_info")

    @cached_property
    def forecast_requests(self) -> DataFrame:
        return self.read("forecast_requests")

    @cached_property
    def demand_forecasts(self) -> DataFrame:
        return self.read("demand_forecasts")

    @cached_property
    def recent_sales(self) -> DataFrame:
        return self.read("recent_sales")

    @cached_property
    def anomaly_log(self) -> DataFrame:
        return self.read("anomaly_log")
