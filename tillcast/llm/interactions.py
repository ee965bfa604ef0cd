"""How five document filters overlap, for every order of applying them.

Documents arrive as a stream of micro-batches. Four filters look at one text alone. The fifth fails a text
that a smaller id has too, which is never final while more documents may come. So keyed state holds the
smallest id of every text seen, with the counts that it entered. When a smaller id arrives, the earlier
document's entry is retracted from its part's counters and entered again as failing the fifth filter.
Every figure of the report follows from the counters: documents per part and set of failed filters.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import permutations

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.tables import staged
from tillcast.session import fresh_path

FILTERS = "ABCDE"
SHORT, REPETITIVE, CAPITALS, SYMBOLS, REPEATED = (1 << i for i in range(len(FILTERS)))
_CAPITAL_LETTERS = bytes(range(ord("A"), ord("Z") + 1))
_CONTINUATION = bytes(range(0x80, 0xC0))  # UTF-8 bytes that start no character
_SYMBOL = re.compile(rb"[#$%&*|]")
LAST_ID = 2 ** 63 - 1
#: Documents that enter the counters together. ``digest`` is null if nothing can change them any more.
ENTRIES = "digest binary, doc_id long, part string, failed int, good boolean, toxic boolean, n long"
COUNTED = ["part", "failed", "good", "toxic"]


def failed_filters(text: bytes) -> int:
    """The filters that a text fails on its own, as a sum of their bits.

    SHORT: under 50 words. REPETITIVE: under 65% of the words are distinct. CAPITALS: over 5% of the
    characters are A to Z. SYMBOLS: it holds one of ``#$%&*|``.
    """
    words = text.split()
    capitals = len(text) - len(text.translate(None, _CAPITAL_LETTERS))
    return (SHORT * (len(words) < 50) + REPETITIVE * (100 * len(set(words)) < 65 * len(words))
            + CAPITALS * (100 * capitals > 5 * len(text.translate(None, _CONTINUATION)))
            + SYMBOLS * bool(_SYMBOL.search(text)))


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's SHA-256 digest and failed filters in place of its text."""
    for batch in batches:
        texts = [t.as_py() or b"" for t in batch["text"]]
        yield pa.RecordBatch.from_arrays(
            [pa.array((hashlib.sha256(t).digest() for t in texts), pa.binary()), batch["doc_id"], batch["part"],
             pa.array(map(failed_filters, texts), pa.int32())], ["digest", "doc_id", "part", "failed"])


def _settle(entries: pd.DataFrame) -> tuple[pd.DataFrame, pd.Series]:
    """Join equal entries, and tell which of them repeat the text of a smaller id."""
    entries = entries.groupby(["digest", "doc_id", *COUNTED], as_index=False)["n"].sum()
    return entries, entries["doc_id"] > entries.groupby("digest")["doc_id"].transform("min")


def _combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Settle repeated texts where they are read, so that few rows of a frequent text travel to its state."""
    for batch in batches:
        entries, repeats = _settle(batch)
        entries.loc[repeats, "failed"] |= REPEATED
        closed = entries[repeats].groupby(COUNTED, as_index=False)["n"].sum()
        yield pd.concat([entries[~repeats], closed.assign(digest=None, doc_id=LAST_ID)])[list(batch.columns)]


def _update(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Changes to the counters from new entries of one bucket of texts, whose smallest ids the state holds."""
    new = pd.concat(batches, ignore_index=True).drop(columns="bucket")
    closed, new = new[new["digest"].isna()], new[new["digest"].notna()]
    held = pa.ipc.open_stream(state.get[0]).read_pandas() if state.exists else new[:0]
    before = held.assign(n=-held["n"])
    entries, repeats = _settle(pd.concat([held, new], ignore_index=True))
    smallest = entries[~repeats]
    table = pa.Table.from_pandas(smallest, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    state.update((sink.getvalue().to_pybytes(),))
    entries.loc[repeats, "failed"] |= REPEATED
    changes = pd.concat([closed, before, entries]).groupby(COUNTED, as_index=False)["n"].sum()
    yield changes[changes["n"] != 0]


def order_steps(spark: SparkSession) -> DataFrame:
    """What each step of each filter order does with documents that fail a given set of filters: 19,200 rows."""
    rows = []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, one in enumerate(order, 1):
            for failed in range(1 << len(FILTERS)):
                fails, gone = failed >> one & 1, failed & before > 0
                rows.append(("".join(FILTERS[i] for i in order), step, failed, int(not (fails or gone)), int(fails and not gone),
                             int(fails and gone), int(failed == 1 << one), 120 // failed.bit_count() if fails else 0))
            before |= 1 << one
    return spark.createDataFrame(rows, "filter_order string, step int, failed int, kept long, removed long, "
                                       "redundant long, unique_fails long, shapley long")


def document_stream(spark: SparkSession, path: str, batches: int = 4, megabytes: int = 256,
                    in_memory_gigabytes: int = 4) -> DataFrame:
    """A folder or file of documents as a stream of about ``batches`` micro-batches of whole files.

    The stream has a session of its own, with one state partition for every ``megabytes`` of files. The state
    takes a few hundredths of the files' size. Over ``in_memory_gigabytes`` of files it lies in RocksDB, where it
    may outgrow the memory, but where each partition takes some megabytes of disk however little it holds.
    """
    files = spark.read.format("binaryFile").load(path).agg(F.count("*").alias("n"), F.sum("length").alias("bytes")).first()
    session = spark.newSession()
    size = files.bytes or 0
    session.conf.set("spark.sql.shuffle.partitions", max(8, size // (megabytes << 20)))
    if size > in_memory_gigabytes << 30:
        session.conf.set("spark.sql.streaming.stateStore.providerClass",
                         "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    pattern = f"{path[:-1]}[{path[-1]}]"  # a stream takes a single file only by a pattern that matches it
    return (session.readStream.schema(spark.read.parquet(path).schema)
            .option("maxFilesPerTrigger", max(1, -(-files.n // batches))).parquet(pattern))


def filter_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per ``part`` (source), set of ``failed`` filters and label, counted from a stream.

    ``docs`` streams ``doc_id``, ``text`` and ``source``; ``labels`` has ``doc_id``, ``quality`` and ``toxic``.
    The stream reads all that is there and stops. If it is cut short, it can be started again from its
    checkpoint on the shared storage, and counts nothing twice.

    A null text is empty, a null source the empty part. A null id is larger than all others. Rows that repeat
    an id with the same text don't fail the filter against repeated texts because of each other. Of repeated
    labels, any that is 1 counts. No documents give no rows.
    """
    spark = docs.sparkSession
    path = fresh_path(spark, "filter-changes")
    marks = staged(labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"),
                                                F.max(F.col("toxic") == 1).alias("toxic")), "document-labels")
    judged = docs.select(F.coalesce("doc_id", F.lit(LAST_ID)).cast("long").alias("doc_id"), F.col("text").cast("binary"),
                         F.coalesce("source", F.lit("")).alias("part")).mapInArrow(
        _judge, "digest binary, doc_id long, part string, failed int")
    marked = judged.join(marks, "doc_id", "left").select(
        "digest", "doc_id", "part", "failed", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")],
        F.lit(1).cast("long").alias("n"))
    buckets = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.xxhash64(F.coalesce("digest", "part")), F.lit(buckets)).alias("bucket")
    changes = (marked.mapInPandas(_combine, ENTRIES).select("*", bucket).groupBy("bucket").applyInPandasWithState(
        _update, "part string, failed int, good boolean, toxic boolean, n long", "held binary", "append", "NoTimeout"))
    query = (changes.writeStream.format("parquet").option("path", path).option("checkpointLocation", f"{path}-progress")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(changes.schema).parquet(path).groupBy(*COUNTED).agg(F.sum("n").alias("n")).filter("n > 0")


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of each order, per part; see filter_counts for the input.

    Returns ``part``, ``filter_order`` and ``step`` with counts of documents: ``kept`` after the step, ``removed``
    by it, ``redundant`` (they fail its filter, but are gone already), ``unique_fails`` (they fail no other
    filter), ``good_lost`` and ``toxic_lost`` (removed by it, by label) and ``shapley`` (removed by its filter,
    summed over all orders).
    """
    counts = filter_counts(docs, labels).groupBy("part", "failed").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic"))
    total = lambda what, of="n": F.sum(F.col(what) * F.col(of))
    return (counts.join(F.broadcast(order_steps(docs.sparkSession)), "failed").groupBy("part", "filter_order", "step").agg(
        *[total(c).alias(c) for c in ("kept", "removed", "redundant", "unique_fails")],
        total("removed", "good").alias("good_lost"), total("removed", "toxic").alias("toxic_lost"),
        total("shapley").alias("shapley")))
