"""Exact top-k inner products for a set of query vectors, with a three-phase uniform threshold.

The vectors' components are split in slices, and a score is the sum of its slices' parts. First, every block
of vectors lists the best parts of one slice, and only the scores of those few vectors are completed. The
k-th best of them is a cutoff that the true k-th score reaches. A vector that reaches the cutoff must reach an
even share of it in some slice, so only vectors that do are collected, and their remaining parts added.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tillcast.llm.tables import staged

SLICES = 2
#: Sums below this stay exact in double precision.
EXACT = 2.0 ** 53


def _blocks(vectors: DataFrame, rows: int, *more: str) -> DataFrame:
    """Vectors of equal length in groups of about ``rows``, one row each: ``dims``, ``block`` and arrays."""
    sizes = vectors.groupBy(F.size("vec").alias("dims")).agg(F.ceil(F.count("*") / rows).alias("blocks"))
    block = F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int").alias("block")
    columns = [F.collect_list(F.struct("row", "id", "vec", *more)).alias("rows")]
    return (vectors.withColumn("dims", F.size("vec")).join(staged(sizes, "vector-blocks"), "dims")
            .groupBy("dims", "blocks", block).agg(*columns))


def _met(queries: DataFrame, vectors: DataFrame) -> DataFrame:
    """Every block of queries beside every block of vectors of the same length, each two in a row of their own."""
    q, v = queries.alias("q"), vectors.alias("v")
    counts = staged(queries.select("dims", F.col("blocks").alias("q_blocks")).distinct()
                    .join(vectors.select("dims", F.col("blocks").alias("v_blocks")).distinct(), "dims"), "block-counts")
    spread = lambda of, n: F.explode(F.sequence(F.lit(0), F.col(n).cast("int") - 1)).alias(of)
    left = q.join(counts, "dims").select("dims", F.col("block").alias("qb"), spread("vb", "v_blocks"), F.col("rows").alias("queries"))
    right = v.join(counts, "dims").select("dims", F.col("block").alias("vb"), spread("qb", "q_blocks"), F.col("rows").alias("vectors"))
    return left.join(right, ["dims", "qb", "vb"]).select("dims", "queries", "vectors")


def _arrays(rows: pa.ListScalar, dims: int):
    """Row numbers, ids and matrix of a block, with the cutoffs if there are any."""
    rows = rows.values
    values = rows.field("vec").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), dims)
    limit = rows.field("cutoff").to_numpy(zero_copy_only=False) if rows.type.get_field_index("cutoff") >= 0 else None
    return rows.field("row").to_numpy(zero_copy_only=False), rows.field("id").to_numpy(zero_copy_only=False), values, limit


def _exact(q: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both matrices in a type that holds all sums of their products exactly."""
    if q.shape[1] * np.abs(q).max(initial=0) * np.abs(v).max(initial=0) >= EXACT:
        return q.astype(np.int64), v.astype(np.int64)
    return q, v


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of the k largest values of each row, in any order."""
    k = min(k, scores.shape[1])
    return np.argpartition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k:]


def listed_scores(q: np.ndarray, v: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query rows, vector rows and scores of the ``k`` best parts of the first slice for every query."""
    q, v = _exact(q, v)
    width = -(-q.shape[1] // SLICES)
    part = q[:, :width] @ v[:, :width].T
    column = _best(part, k)
    row, column = np.repeat(np.arange(len(q)), column.shape[1]), column.ravel()
    return row, column, part[row, column] + np.einsum("ij,ij->i", q[row, width:], v[column, width:])


def reaching_scores(q: np.ndarray, v: np.ndarray, cutoff: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query rows, vector rows and scores of the pairs with an even share of the query's ``cutoff`` in some slice."""
    q, v = _exact(q, v)
    parts = [a @ b.T for a, b in zip(np.array_split(q, SLICES, axis=1), np.array_split(v, SLICES, axis=1))]
    share = cutoff[:, None] / SLICES
    row, column = np.nonzero(np.logical_or.reduce([part >= share for part in parts]))
    return row, column, sum(part[row, column] for part in parts)


def top_products(vectors: DataFrame, is_query: Column, k: int, query_rows: int = 1024, vector_rows: int = 4096) -> DataFrame:
    """The ``k`` largest inner products of every query vector with all other vectors, exactly.

    ``vectors`` has a long ``id`` and ``vec``, an array of whole numbers as doubles; ``is_query`` picks the
    queries. Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``. Ties go to the smaller id, and a
    query with fewer partners gets all of them.

    Rows with a null id or vector, or with null or non-finite components, take no part. Only vectors of
    equal length are compared. Rows that share an id count each for itself, as queries and as partners. An
    empty table gives an empty result.
    """
    whole = vectors.filter("id is not null and vec is not null").filter(
        ~F.exists("vec", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    whole = staged(whole.select(F.monotonically_increasing_id().alias("row"), "id", "vec"), "whole-vectors")
    queries, blocks = whole.filter(is_query), staged(_blocks(whole, vector_rows), "vector-rows")

    def first_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dims, q, v in zip(*(batch[name] for name in ("dims", "queries", "vectors"))):
                (q_rows, _, q, _), (v_rows, _, v, _) = _arrays(q, dims.as_py()), _arrays(v, dims.as_py())
                row, column, score = listed_scores(q, v, k + 1)
                other = q_rows[row] != v_rows[column]
                yield pa.RecordBatch.from_arrays([pa.array(q_rows[row[other]]), pa.array(score[other].astype(np.int64))],
                                                 ["row", "score"])

    listed = _met(_blocks(queries, query_rows), blocks).mapInArrow(first_scores, "row long, score long")
    best = W.partitionBy("row").orderBy(F.desc("score"))
    cutoffs = staged(listed.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
                     .filter(F.col("rank") == k).select("row", F.col("score").alias("cutoff")), "score-cutoffs")

    def final_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dims, q, v in zip(*(batch[name] for name in ("dims", "queries", "vectors"))):
                (q_rows, q_ids, q, cutoff), (v_rows, v_ids, v, _) = _arrays(q, dims.as_py()), _arrays(v, dims.as_py())
                order = np.argsort(v_ids)
                v_rows, v_ids, v = v_rows[order], v_ids[order], v[order]
                cutoff = np.where(np.isnan(cutoff.astype(float)), -np.inf, cutoff.astype(float))
                row, column, score = reaching_scores(q, v, cutoff)
                enough = (score >= cutoff[row]) & (q_rows[row] != v_rows[column])
                row, column, score = row[enough], column[enough], score[enough].astype(np.int64)
                order = np.lexsort((column, -score, row))  # a block sends no more than k entries per query
                row, column, score = row[order], column[order], score[order]
                place = np.arange(len(row)) - np.searchsorted(row, row)
                few = place < k
                yield pa.RecordBatch.from_arrays(
                    [pa.array(q_rows[row[few]]), pa.array(q_ids[row[few]]), pa.array(v_ids[column[few]]), pa.array(score[few])],
                    ["row", "query_id", "id", "score"])

    limited = _blocks(queries.join(cutoffs, "row", "left"), query_rows, "cutoff")
    found = _met(limited, blocks).mapInArrow(final_scores, "row long, query_id long, id long, score long")
    order = W.partitionBy("row").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")
