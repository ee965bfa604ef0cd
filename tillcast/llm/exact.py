"""Exact duplicates among documents, found by comparing recipes of content-defined chunks.

Each text is cut where a rolling hash of its last 32 bytes says so, so passages that texts share are cut
alike wherever they stand. Every different chunk is moved once to verify that its digest names it alone.
From then on a document is its recipe, the ordered list of its chunks' identifiers, however long its text.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window as W

from tillcast.llm.tables import staged, with_group

#: Bytes of a chunk: none but a text's last is shorter than LEAST, none is longer than MOST.
LEAST, MOST = 1024, 16_384
#: A place is a cut if this many leading bits of its rolling hash are zero: one place in 2,048.
CUT_BITS = 11
WINDOW = 32
#: Bytes hashed at once, so that a very long text needs little memory beside itself.
PIECE = 1 << 20
GEAR = np.random.default_rng(32).integers(0, 1 << 32, 256, dtype=np.uint32)
#: White space that is not one plain space already.
UNEVEN_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def cut_places(data: np.ndarray) -> np.ndarray:
    """Ends of all byte windows whose rolling hash asks for a cut."""
    found = []
    for start in range(0, len(data), PIECE):
        before = min(start, WINDOW - 1)
        rolled = GEAR[data[start - before:start + PIECE]]
        for shift in (1, 2, 4, 8, 16):  # each step doubles the bytes that a place's hash covers
            rolled[shift:] += rolled[:-shift] << np.uint32(shift)
        found.append(np.flatnonzero(rolled[before:] >> np.uint32(32 - CUT_BITS) == 0) + start + 1)
    return np.concatenate(found) if found else np.empty(0, np.int64)


def chunk_ends(text: bytes) -> list[int]:
    """Where each chunk of a text ends; an empty text has none."""
    ends, start = [], 0
    places = cut_places(np.frombuffer(text, np.uint8)).tolist() if len(text) > LEAST else []
    for place in [*places, len(text)]:
        while place - start > MOST:
            start += MOST
            ends.append(start)
        if place - start >= LEAST or place == len(text) > start:
            start = place
            ends.append(start)
    return ends


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def _chunk_ends(texts: pa.Array) -> pa.Array:
    return pa.array((chunk_ends(t.as_py()) for t in texts), pa.list_(pa.int32()))


def _clash_numbers(recipes: DataFrame, clashes: DataFrame) -> DataFrame:
    """Per row with such chunks, their places and the number of each among the contents of its digest."""
    uses = (recipes.select("row", F.posexplode(F.arrays_zip("digests", "contents")).alias("place", "chunk"))
            .select("row", "place", F.col("chunk.digests").alias("digest"), F.col("chunk.contents").alias("content"))
            .join(clashes, "digest"))
    number = F.row_number().over(W.partitionBy("digest").orderBy("content"))
    numbered = uses.select("digest", "content").distinct().withColumn("number", number)
    return uses.join(numbered, ["digest", "content"]).groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("place", "number"))).alias("numbers"))


def exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """Which document stands for each, from columns ``doc_id`` and ``text``.

    Texts are equal if they are identical once every run of ASCII white space is one space; null counts as
    empty. Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (the smallest id of its group of equal
    texts), ``group_size``, ``kept`` and ``text_sha256`` (of the evened text).

    One row of each group is kept, also if its id is repeated. A null id comes after all others. Chunks with
    equal digests are told apart by their contents, so no two different texts are ever taken for equal.
    """
    text = F.regexp_replace(F.coalesce("text", F.lit("")), UNEVEN_SPACE, " ").cast("binary")
    cut = (docs.select("doc_id", F.monotonically_increasing_id().alias("row"), text.alias("text"))
           .withColumn("ends", _chunk_ends("text")))
    start = lambda at: F.coalesce(F.get("ends", at - 1), F.lit(0))
    recipes = cut.select("doc_id", "row", F.sha2("text", 256).alias("text_sha256"), F.transform(
        "ends", lambda end, at: F.substring("text", start(at) + 1, end - start(at))).alias("contents"))
    recipes = staged(recipes.withColumn("digests", F.transform("contents", lambda content: digest(content))), "recipes")

    chunks = recipes.select(F.explode(F.arrays_zip("digests", "contents")).alias("chunk")).select("chunk.*").distinct()
    clashes = staged(chunks.groupBy(F.col("digests").alias("digest")).count().filter("count > 1").select("digest"),
                     "clashing-digests")
    rows = recipes.drop("contents")
    if clashes.isEmpty():
        rows = rows.withColumn("numbers", F.lit(None).cast("array<struct<place:int,number:int>>"))
    else:
        rows = staged(rows.join(_clash_numbers(recipes, clashes), "row", "left"), "told-apart")

    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")
    groups = staged(rows.groupBy("digests", "numbers").agg(first, F.count("*").alias("group_size")), "equal-recipes")
    return with_group(rows, groups, ["digests", "numbers"]).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256")
