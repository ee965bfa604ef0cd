"""The sales topic as a streaming DataFrame, read from its earliest record.

Format and options are arguments: ``format='kafka'`` with ``kafka.bootstrap.servers``
and ``subscribe`` reads a broker (``startingOffsets`` is forced to earliest), and a
file format reads landed topic records with the declared record schema, however old
their files are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.schemas import MESSAGES

#: Spark skips files dated more than a week before the newest one seen, unless told otherwise.
ANY_AGE = "36500d"


def stream_source(spark: SparkSession, fmt: str, options: dict | None = None,
                  path: str | None = None, max_per_trigger: int | None = None) -> DataFrame:
    opts = dict(options or {})
    reader = spark.readStream.format(fmt)
    if fmt == "kafka":
        opts["startingOffsets"] = "earliest"
        if max_per_trigger:
            opts["maxOffsetsPerTrigger"] = str(max_per_trigger)
    else:
        reader = reader.schema(MESSAGES).option("maxFileAge", ANY_AGE)
        if max_per_trigger:
            opts["maxFilesPerTrigger"] = str(max_per_trigger)
    stream = reader.options(**opts).load(path) if path else reader.options(**opts).load()
    return stream.select(
        F.col("topic").cast("string"), F.col("partition").cast("int"), F.col("offset").cast("bigint"),
        F.col("timestamp").cast("timestamp_ntz"), F.col("timestampType").cast("int"),
        F.col("key").cast("binary"), F.col("value").cast("binary"))


def drain_to_table(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Run a stream until every available record is written to a Parquet folder (exactly once)."""
    query = (stream.writeStream.format("parquet").option("path", path)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
