"""Even, stable placement of documents on shards through a lookup table.

Every shard has its own order of preference over the slots of a table of prime size. Shards take turns,
each claiming the first free slot in its order, until the table is full. Slots are shared out evenly, and
adding or removing a shard moves few of them.
"""

from __future__ import annotations

from collections.abc import Sequence

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.tables import packed


def lookup_table(shards: Sequence[str], size: int = 65_537) -> list[int]:
    """The shard number that owns each slot. ``size`` must be prime and at least the number of shards."""
    if size < 2 or any(size % n == 0 for n in range(2, int(size ** 0.5) + 1)):
        raise ValueError("the table size must be prime, or preference orders would miss slots")
    if not 0 < len(shards) <= size or len(set(shards)) < len(shards):
        raise ValueError("shards need distinct names, and one slot each at least")
    start = [xxhash.xxh64_intdigest(name, 1) % size for name in shards]
    step = [xxhash.xxh64_intdigest(name, 2) % (size - 1) + 1 for name in shards]
    owner, left = [-1] * size, size
    while left:
        for shard in range(len(shards)):
            while owner[start[shard]] >= 0:
                start[shard] = (start[shard] + step[shard]) % size
            owner[start[shard]] = shard
            left -= 1
            if not left:
                break
    return owner


def sharded(docs: DataFrame, key: Column, shards: Sequence[str], size: int = 65_537) -> DataFrame:
    """Each row with its shard; returns ``doc`` (a struct of all columns), ``slot`` and ``shard``.

    The table of ``size`` slots is broadcast, so placing a row is one hash and one lookup, without a
    shuffle. Equal keys share a shard, and null keys are a key like others.
    """
    owner = docs.sparkSession.createDataFrame(
        [(slot, shards[shard]) for slot, shard in enumerate(lookup_table(shards, size))], "slot int, shard string")
    slot = F.pmod(F.xxhash64(key), F.lit(size)).cast("int").alias("slot")
    return docs.select(packed(docs), slot).join(F.broadcast(owner), "slot").select("doc", "slot", "shard")
