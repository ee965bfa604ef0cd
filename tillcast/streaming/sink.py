"""Stream append of decoded sale lines into the transactions table.

Each micro-batch is written as its own partition folder
``ingest_stream=<stream>/ingest_batch=<id>`` with a dynamic partition overwrite. The stream's
name comes from its checkpoint, so another stream into the same table, or rows stored there
before, are never touched. Batch ids and their offsets are fixed by
the checkpoint, so a batch replayed after a crash replaces exactly what its
first attempt wrote: a restart never stores a record twice. Valid lines and
rejects of one batch are written in the same batch function.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillcast.session import path_exists
from tillcast.streaming.decode import SALE_LINES, classify, decoded_rows, rejected_rows

STREAM_COL, BATCH_COL = "ingest_stream", "ingest_batch"


def stream_name(checkpoint: str) -> str:
    """A name that stays the same whenever a stream restarts from this checkpoint."""
    return "s" + hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:16]


def write_batch(df: DataFrame, path: str, stream: str, batch_id: int) -> None:
    (df.withColumn(STREAM_COL, F.lit(stream)).withColumn(BATCH_COL, F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(STREAM_COL, BATCH_COL).parquet(path))


def stream_append(stream: DataFrame, table_path: str, rejects_path: str, checkpoint: str,
                  available_now: bool = True) -> list[tuple[int, int]]:
    """Decode ``stream`` and append valid lines to ``table_path``; returns (batch, appended rows).

    The counts come from Spark's observed metrics of each micro-batch.
    """
    counts: list[tuple[int, int]] = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = classify(batch).persist()
        appended = Observation(f"appended-{uuid.uuid4().hex}")
        write_batch(decoded_rows(classified).observe(appended, F.count(F.lit(1)).alias("rows")),
                    table_path, stream_name(checkpoint), batch_id)
        write_batch(rejected_rows(classified), rejects_path, stream_name(checkpoint), batch_id)
        counts.append((batch_id, int(appended.get["rows"])))
        classified.unpersist()

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    query.awaitTermination()
    return counts


def read_appended(spark, table_path: str, schema: str = SALE_LINES) -> DataFrame:
    """All rows of the table: those of every stream, and those stored in it before; none while there is no table."""
    if not path_exists(spark, table_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(table_path)
