"""How the vocabularies of a language's sources differ, from hash-consed segment trees over term counts.

The terms of a language are dealt to blocks, and within a block every source has a segment tree over the
term ids: leaves hold the source's counts, and equal subtrees are one node, within and across sources. Two
trees are compared by walking both from their roots together. A pair of nodes that is met again is not
walked again, it only counts more often; so sources that lack the same terms share most of their walk.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tillcast.llm.tables import staged

#: Lower-cases A to Z and turns ASCII characters other than letters into spaces, byte by byte.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Shares are whole numbers of this part of one.
UNIT = 1_000_000_000


def term_counts(docs: DataFrame, held_terms: int = 1_000_000) -> DataFrame:
    """Occurrences ``n`` of every term and the number of documents with it, per ``lang`` and ``source``.

    A task adds up its documents, and passes on what it has whenever it holds over ``held_terms`` counts. All
    counts of a term of a language end up in the same partition, so sums over its sources need no further shuffle.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple, Counter] = defaultdict(Counter)
        within: dict[tuple, Counter] = defaultdict(Counter)

        def passed_on():
            for (lang, source), terms in found.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()),
                     pa.array(terms.keys(), pa.binary()), pa.array(terms.values(), pa.int64()),
                     pa.array(map(within[lang, source].__getitem__, terms), pa.int64())],
                    ["lang", "source", "term", "n", "documents"])
            found.clear()
            within.clear()

        for batch in batches:
            for at, (lang, source, text) in enumerate(zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"])):
                terms = text.as_py().translate(_TERM_BYTES).split()
                found[lang, source].update(terms)
                within[lang, source].update(set(terms))
                if at % 100 == 99 and sum(map(len, found.values())) > held_terms:
                    yield from passed_on()
        yield from passed_on()

    return (docs.select("lang", "source", F.col("text").cast("binary")).mapInArrow(
        count, "lang string, source string, term binary, n long, documents long")
        .withColumn("term", F.col("term").cast("string")).repartition("lang", "term")
        .groupBy("lang", "source", "term")
        .agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))


def share(count, total, terms):
    """The smoothed share of a term, ``1 + floor(UNIT * (count + 2) / (total + 2 * terms))``, exactly.

    It divides in two steps, so that totals up to 10 ** 14 stay within 64 bits. Takes columns or arrays.
    """
    whole = total + 2 * terms
    if isinstance(whole, Column):
        high = (count + 2) * 100_000
        div = lambda a, b: F.call_function("div", a, b)
        return 1 + div(high, whole) * 10_000 + div(high % whole * 10_000, whole)
    high = (count + 2) * 100_000
    return 1 + high // whole * 10_000 + high % whole * 10_000 // whole


def trees(counts: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Hash-consed segment trees over the rows of ``counts``, whose width is a power of two.

    Returns the root of each row, the two children of every node per level from the roots down, and the
    count that each leaf stands for. Nodes are numbered per level, equal subtrees alike.
    """
    leaves, nodes = np.unique(counts, return_inverse=True)
    nodes, levels = nodes.reshape(counts.shape), []
    while nodes.shape[1] > 1:
        below = int(nodes.max()) + 1
        pairs, nodes_above = np.unique(nodes[:, ::2] * below + nodes[:, 1::2], return_inverse=True)
        levels.append(np.stack([pairs // below, pairs % below], axis=1))
        nodes = nodes_above.reshape(len(counts), -1)
    return nodes[:, 0], levels[::-1], leaves


def walk(root: int, others: np.ndarray, levels: list[np.ndarray], leaves: np.ndarray):
    """Walk one tree beside each of several others, every pair of nodes of a level once.

    Returns the pairs of counts met at the leaves: the other tree's position, both counts, and how often.
    """
    other, a, b, times = np.arange(len(others)), np.full(len(others), root), others, np.ones(len(others), np.int64)
    for children in [*levels, None]:
        size = int(b.max(initial=0)) + 1
        key, at, inverse = np.unique((other * (int(a.max(initial=0)) + 1) + a) * size + b, return_index=True, return_inverse=True)
        other, a, b = other[at], a[at], b[at]
        times = np.bincount(inverse, times, len(key)).astype(np.int64)
        if children is not None:
            other, times = np.tile(other, 2), np.tile(times, 2)
            a, b = children[a].T.ravel(), children[b].T.ravel()
    return other, leaves[a], leaves[b], times


def _block_divergences(key, counted: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """Summed differences of every two sources over one block of a language's terms."""
    terms, at = np.unique(counted["term"].to_numpy(object), return_inverse=True)
    kept, totals = sources["terms"].iloc[0], np.asarray(sources["totals"].iloc[0], np.int64)
    counts = np.zeros((len(totals), 1 << max(len(terms) - 1, 0).bit_length()), np.int64)
    counts[:, len(terms):] = -1  # stands for no term
    counts[counted["place"], at] = counted["n"]
    roots, levels, leaves = trees(counts)
    found = []
    for one in range(len(totals) - 1):
        other, a, b, times = walk(roots[one], roots[one + 1:], levels, leaves)
        real = a >= 0
        other, times = other[real], times[real]
        p, q = share(a[real], totals[one], kept), share(b[real], totals[one + 1:][other], kept)
        value = np.zeros(len(totals) - one - 1, np.int64)
        np.add.at(value, other, (p - q) ** 2 // (p + q) * times)
        found.append(pd.DataFrame({"lang": key[0], "a": one, "b": np.arange(one + 1, len(totals)), "value": value}))
    return pd.concat(found) if found else pd.DataFrame({"lang": [], "a": [], "b": [], "value": []})


def source_divergences(docs: DataFrame, min_documents: int = 10, top_terms: int = 10, cells: int = 1 << 21) -> DataFrame:
    """How far the term shares of a language's sources lie apart, and which terms mark each source.

    Reads ``text``, ``lang`` and ``source``; null counts as empty. Terms are runs of letters and other non-ASCII
    characters, with A to Z lower-cased; those in at least ``min_documents`` documents of the language are kept.
    The difference of two shares p and q (see ``share``) is ``floor((p - q) ** 2 / (p + q))``.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` within source and part. In part ``pair``
    the item is another source of the language and the value sums all kept terms. In part ``term`` the item is one
    of the ``top_terms`` terms that are more frequent in the source than in the language. Ties go to the first item
    in the alphabet. Sources without kept terms have pairs too; an empty table gives no rows.

    A block holds about ``cells`` counts, sources times terms, so no task gets a whole vocabulary.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    of_term = W.partitionBy("lang", "term")
    counts = staged(term_counts(docs).withColumns({"documents": F.sum("documents").over(of_term), "lang_n": F.sum("n").over(of_term)})
                    .filter(F.col("documents") >= min_documents).drop("documents"), "kept-terms")
    langs = counts.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("n").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    place = F.row_number().over(W.partitionBy("lang").orderBy("source")) - 1
    groups = staged(docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
                    .na.fill(0).withColumn("place", place), "sources")

    blocks = F.greatest(F.ceil(F.col("terms") * F.col("size") / cells), F.lit(1)).cast("int").alias("blocks")
    languages = staged(groups.groupBy("lang", "terms").agg(F.sort_array(F.collect_list(F.struct("place", "total"))).alias("sources"))
                       .select("lang", "terms", F.col("sources.total").alias("totals"), F.size("sources").alias("size"))
                       .select("*", blocks), "languages")
    dealt = counts.join(languages.select("lang", "blocks"), "lang").join(groups.select("lang", "source", "place"), ["lang", "source"]).select(
        "lang", F.pmod(F.xxhash64("term"), "blocks").cast("int").alias("block"), "term", "n", "place")
    beside = languages.select("lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "terms", "totals")
    pairs = (dealt.groupBy("lang", "block").cogroup(beside.groupBy("lang", "block"))
             .applyInPandas(_block_divergences, "lang string, a int, b int, value long")
             .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    name = lambda of, alias: groups.select("lang", F.col("place").alias(of), F.col("source").alias(alias))
    both = (pairs.join(name("a", "first"), ["lang", "a"]).join(name("b", "second"), ["lang", "b"])
            .withColumn("two", F.explode(F.array(F.array("first", "second"), F.array("second", "first")))))

    marks = counts.join(groups, ["lang", "source"]).withColumn("p", share(F.col("n"), F.col("total"), F.col("terms"))).withColumn(
        "q", share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))).filter("p > q")
    rank = F.row_number().over(W.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    listed = lambda part, rows: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank)
    return listed("pair", both.select("lang", F.col("two")[0].alias("source"), F.col("two")[1].alias("item"), "value")).union(
        listed("term", marks.select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value")))
        .filter(F.col("rank") <= top_terms))
