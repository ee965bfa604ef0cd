"""Near-duplicate documents by SimHash fingerprints and an inverted index on fingerprint bytes.

Two 64-bit fingerprints that differ in at most d bits differ in at most d of their 8 bytes, so they
share the other 8 - d at the same positions. The index files every distinct fingerprint under sets of
positional bytes, chosen so that any such pair has one set in common. Within a posting list the shared
positional bytes of each pair are tallied; pairs that reach 8 - d go on to the exact bit count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.llm.graph import components
from tillcast.llm.tables import staged, with_group

BYTES = 8
_ONES = np.array([[byte >> 7 - bit & 1 for bit in range(8)] for byte in range(256)])


def shingles(text: bytes, size: int) -> list[bytes]:
    """All runs of ``size`` words, space-joined, repeats included; a shorter text is one run."""
    words = text.lower().split()  # of bytes: changes A-Z only, and splits at ASCII white space only
    if len(words) <= size:
        return [b" ".join(words)] if words else []
    return list(map(b" ".join, zip(*(words[i:] for i in range(size)))))


def fingerprint(text: bytes | None, size: int) -> int:
    """The SimHash of a text: each bit is set if over half of the shingle hashes have it set."""
    runs = shingles(text or b"", size)
    if not runs:
        return 0
    hashes = np.frombuffer(b"".join([xxhash.xxh64_digest(run, 42) for run in runs]), np.uint8)
    tally = np.bincount((hashes.reshape(-1, BYTES) + 256 * np.arange(BYTES)).ravel(), minlength=256 * BYTES)
    bits = 2 * (tally.reshape(BYTES, 256) @ _ONES) > len(runs)
    return int.from_bytes(np.packbits(bits).tobytes(), "big", signed=True)


def fingerprints(text, shingle_words: int):
    """A column with the fingerprint of the string column ``text``, as a signed long."""
    def run(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint(t.as_py(), shingle_words) for t in texts), pa.int64())
    return F.arrow_udf(run, T.LongType())(text.cast("binary"))


@cache
def byte_sets(shared: int) -> list[tuple[int, ...]]:
    """Sets of byte positions such that any ``shared`` of the 8 positions include a whole set.

    The sets have up to 3 positions, so that a posting list holds a small part of all fingerprints.
    They are picked greedily by how many of the still uncovered position choices they serve.
    """
    size = min(shared, 3)
    left, chosen = set(combinations(range(BYTES), shared)), []
    while left:
        best = max(combinations(range(BYTES), size), key=lambda s: sum(set(s) <= set(x) for x in left))
        chosen.append(best)
        left = {x for x in left if not set(best) <= set(x)}
    return chosen


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of a[i] and b[i] in ``root``, which maps each member to its set's smallest."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root != root[root]).any():
            root[:] = root[root]


def linked(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all near fingerprints of equal keys: a tree per group of them, not every pair.

    ``keys`` must be sorted. Returns positions of linked rows.
    """
    prints = prints.view(np.uint64)  # NumPy counts the bits of a signed number's absolute value
    parts, root = prints.view(np.uint8).reshape(-1, BYTES), np.arange(len(keys))
    left, lag = np.arange(len(keys)), 0
    while len(left):
        lag += 1
        left = left[left + lag < len(keys)]
        left = left[keys[left] == keys[left + lag]]
        tally = (parts[left] == parts[left + lag]).sum(axis=1)
        near = left[tally >= BYTES - max_bits]
        near = near[np.bitwise_count(prints[near] ^ prints[near + lag]) <= max_bits]
        if len(near):
            _unite(root, near, near + lag)
    joined = np.flatnonzero(root != np.arange(len(root)))
    return joined, root[joined]


def near_links(prints: DataFrame, max_bits: int, block: int = 2000) -> DataFrame:
    """Links ``a``, ``b`` between ids of distinct fingerprints; columns ``id`` and ``print``.

    Their components are those of all pairs within ``max_bits`` bits. A posting list over ``block``
    fingerprints is split in blocks, and every two blocks meet in a group of their own: no pair is
    lost, and no task holds more than two blocks of one list at a time.
    """
    if not 0 <= max_bits < BYTES:
        raise ValueError("the byte index needs at least one shared byte: max_bits from 0 to 7")
    byte = [F.shiftrightunsigned("print", 8 * i).bitwiseAND(255) for i in range(BYTES)]
    keys = [sum((F.shiftleft(byte[p], 8 * k) for k, p in enumerate(ps)), F.lit(n << 24))
            for n, ps in enumerate(byte_sets(BYTES - max_bits))]
    filed = prints.select(F.explode(F.array(*keys)).alias("key"), "id", "print")
    long = staged(filed.groupBy("key").count().filter(F.col("count") > block)
                  .select("key", F.ceil(F.col("count") / block).cast("int").alias("blocks")), "long-lists")
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    others = F.transform(F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: b != own),
                         lambda b: F.least(b, own) * F.col("blocks") + F.greatest(b, own))
    dealt = (filed.join(long, "key", "left")
             .withColumn("pair", F.explode(F.when(F.col("blocks") > 1, others).otherwise(F.array(F.lit(0)))))
             .select("key", "pair", "id", "print").repartition("key", "pair").sortWithinPartitions("key", "pair"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(key, ids, marks):
            a, b = linked(key, marks, max_bits)
            return pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

        rest = [np.empty(0, np.int64) for _ in range(4)]
        for batch in batches:  # a list may go on in the next batch: its rows wait for it
            key, pair, ids, marks = (np.concatenate([old, new.to_numpy()]) for old, new in zip(rest, batch.columns))
            if not len(key):
                continue
            change = np.flatnonzero((key[1:] != key[:-1]) | (pair[1:] != pair[:-1])) + 1
            run, last = np.zeros(len(key), np.int64), change[-1] if len(change) else 0
            run[change] = 1
            rest = [key[last:], pair[last:], ids[last:], marks[last:]]
            yield links(np.cumsum(run)[:last], ids[:last], marks[:last])
        yield links(np.zeros(len(rest[0]), np.int64), rest[2], rest[3])

    return dealt.withColumn("pair", F.col("pair").cast("long")).mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, carry: list[str] = ()) -> DataFrame:
    """Fingerprint and component of every document, from columns ``doc_id`` and ``text``.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits; a component holds
    all documents that links connect, and is named by its smallest ``doc_id``. Returns ``doc_id``, the columns
    in ``carry``, ``fingerprint`` (a long) and ``component_id``.

    Null, empty and blank texts have fingerprint 0 and are linked by it like others. Equal
    fingerprints are indexed once, however many documents share them. A repeated row comes back as
    often as it came; a document with a null id keeps its group's component.
    """
    marked = staged(docs.select("doc_id", *carry, fingerprints(F.col("text"), shingle_words).alias("fingerprint")), "fingerprints")
    prints = staged(marked.groupBy(F.col("fingerprint").alias("print")).agg(
        F.min("doc_id").alias("id"), F.count("*").alias("group_size")), "distinct-fingerprints")
    groups = components(near_links(prints.select("id", "print").dropna(), max_bits))
    named = staged(prints.join(groups, F.col("id") == F.col("node"), "left").select(
        F.col("print").alias("fingerprint"), "group_size", F.coalesce("component", "id").alias("component_id")), "fingerprint-components")
    return with_group(marked, named, ["fingerprint"]).drop("group_size")
