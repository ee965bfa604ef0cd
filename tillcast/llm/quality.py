"""Quality rules whose limits come from the corpus: quantile sketches per language and source.

Each text gets five counts. A few shares of these counts are summarised per language and source in
log-binned histograms. Such a histogram is a quantile sketch with a fixed relative error; two of
them merge by adding their bins, so map tasks pre-aggregate them, a group of any size ends as a few
hundred rows, and the result does not depend on how rows were partitioned. Limits read from the
sketches are joined back to the documents.
"""

from __future__ import annotations

import math
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W
from pyspark.sql import types as T

from tillcast.llm.tables import staged

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")

#: Share of the counts: the least spread assumed between its quartiles, and whether low values are odd too.
SHARES = {
    "mean_word_chars": (0.3, True),
    "symbol_share": (0.01, False),
    "dup_line_share": (0.12, False),
    "repeat_share": (0.1, False),
}

MIN_WORDS = 50
RELATIVE_ERROR = 0.01
_GAMMA = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found twice or more, its first occurrence included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    found, total, end = Counter(windows), 0, 0
    for i, window in enumerate(windows):
        if found[window] > 1:
            total += i + 3 - max(end, i)
            end = i + 3
    return total


def text_counts(text: str | None) -> tuple[int, ...]:
    """The values of COUNTS for one text; a null text counts as an empty one."""
    text = text or ""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), len(lines))


@F.arrow_udf(T.StructType([T.StructField(c, T.LongType()) for c in COUNTS]))
def count_text(texts: pa.Array) -> pa.Array:
    columns = zip(*(text_counts(t.as_py()) for t in texts)) if len(texts) else [[] for _ in COUNTS]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], COUNTS)


def _shares(q):
    """The columns named in SHARES, from a struct of counts; null where a text has no word."""
    words = F.nullif(q["n_words"], F.lit(0))
    return {
        "mean_word_chars": q["word_chars"] / words,
        "symbol_share": q["n_symbols"] / F.nullif(q["word_chars"], F.lit(0)),
        "dup_line_share": q["n_dup_lines"] / F.nullif(q["n_lines"], F.lit(0)),
        "repeat_share": q["n_repeat_words"] / words,
    }


def sketch(values: DataFrame, *keys: str) -> DataFrame:
    """Quantile sketch of the columns ``share`` and ``value`` per key: one row per key, share and bin.

    Bin 0 holds zeros; other bins grow by a constant factor, so any quantile is off by at most
    RELATIVE_ERROR of its value. Sketches merge by summing ``n`` per bin.
    """
    bins = F.when(F.col("value") > 0, F.ceil(F.log("value") / math.log(_GAMMA)).cast("int"))
    return values.groupBy(*keys, "share", bins.alias("bin")).agg(F.count("*").alias("n"))


def quartiles(sketches: DataFrame, *keys: str) -> DataFrame:
    """First and third quartile of every sketch, with the number of values in it."""
    group = W.partitionBy(*keys, "share")
    value = F.when(F.col("bin").isNull(), 0.0).otherwise(2 * F.pow(F.lit(_GAMMA), "bin") / (_GAMMA + 1))
    ranked = sketches.select(
        *keys, "share", value.alias("value"), F.sum("n").over(group).alias("total"),
        F.sum("n").over(group.orderBy(F.asc_nulls_first("bin"))).alias("upto"))
    return ranked.groupBy(*keys, "share").agg(
        F.min(F.when(F.col("upto") >= 0.25 * F.col("total"), F.col("value"))).alias("q1"),
        F.min(F.when(F.col("upto") >= 0.75 * F.col("total"), F.col("value"))).alias("q3"),
        F.max("total").alias("total"))


def common_sketch(sketches: DataFrame, most: int) -> DataFrame:
    """Sum of the sketches of all languages and sources, each counted as at most ``most`` texts.

    So a large group cannot set the standard by which it is judged. Counts are scaled to whole numbers,
    which add up to the same in any order.
    """
    total = F.sum("n").over(W.partitionBy("lang", "source", "share"))
    scaled = sketches.select("share", "bin", F.ceil(F.col("n") * F.lit(1000.0 * most) / F.greatest(total, F.lit(most))).alias("n"))
    return scaled.groupBy("share", "bin").agg(F.sum("n").alias("n"))


def limits(scored: DataFrame, width: float, min_rows: int) -> DataFrame:
    """Lowest and highest accepted value of each share, per language and source.

    A group of fewer than ``min_rows`` texts takes the limits of its whole language, whose sketch
    is the sum of its sources' sketches. Where only high values are odd, no group may go beyond the limit
    of all groups together: one in which a quarter of the texts repeat themselves would accept any repetition.
    """
    rows = F.explode(F.array(*[
        F.struct(F.lit(name).alias("share"), value.alias("value")) for name, value in _shares(F.col("q")).items()]))
    values = scored.select("lang", "source", rows.alias("v")).select("lang", "source", "v.*").dropna(subset=["value"])
    by_source = staged(sketch(values, "lang", "source"), "quality-sketches")
    by_lang = by_source.groupBy("lang", "share", "bin").agg(F.sum("n").alias("n"))
    own, wide = quartiles(by_source, "lang", "source").alias("a"), quartiles(by_lang, "lang").alias("b")
    few = F.col("a.total") < min_rows
    q1, q3 = (F.when(few, F.col(f"b.{q}")).otherwise(F.col(f"a.{q}")) for q in ("q1", "q3"))
    least = F.create_map(*[F.lit(x) for name, (spread, _) in SHARES.items() for x in (name, spread)])
    spread = lambda q1, q3, share: width * F.greatest(q3 - q1, least[share])
    one_sided = F.col("share").isin([name for name, (_, both) in SHARES.items() if not both])
    common = quartiles(common_sketch(by_source, min_rows).filter(one_sided)).select(
        "share", (F.col("q3") + spread(F.col("q1"), F.col("q3"), F.col("share"))).alias("most")).alias("c")
    joined = own.join(wide, F.col("a.lang").eqNullSafe(F.col("b.lang")) & (F.col("a.share") == F.col("b.share"))).join(
        common, F.col("a.share") == F.col("c.share"), "left")
    around = spread(q1, q3, F.col("a.share"))
    ends = joined.select("a.lang", "a.source", "a.share", (q1 - around).alias("low"), F.least(q3 + around, "c.most").alias("high"))
    return ends.groupBy("lang", "source").agg(
        *[F.max(F.when(F.col("share") == s, F.col(end))).alias(f"{s}_{end}") for s in SHARES for end in ("low", "high")])


def quality_rules(docs: DataFrame, carry: list[str] | None = None, width: float = 3.0, min_rows: int = 30) -> DataFrame:
    """Judge every document; returns columns ``doc`` (a struct), the counts, ``base_failed`` and ``kept``.

    ``docs`` needs ``text``, ``lang`` and ``source``; ``carry`` names the columns that ``doc`` holds
    (all by default), whatever their names. A text fails the base rules with fewer than MIN_WORDS words or with over half of
    its words in repeated windows. Others are kept if each share lies within ``width`` spreads of
    the quartiles of its language and source, and the shares of which only high values are odd also lie
    within those of all groups together.

    Null languages and sources form groups of their own. Null and empty texts have no words and
    fail. Repeated rows are judged alike, each on its own; an empty table gives an empty result.
    """
    carried = [F.col(f"`{c}`") for c in (carry or docs.columns)]
    scored = staged(docs.select(F.struct(*carried).alias("doc"), "lang", "source",
                                count_text("text").alias("q")), "quality-counts")
    ends = staged(limits(scored, width, min_rows), "quality-limits").alias("e")
    inside = F.lit(True)
    for name, value in _shares(F.col("q")).items():
        inside &= value <= F.col(f"e.{name}_high")
        if SHARES[name][1]:
            inside &= value >= F.col(f"e.{name}_low")
    failed = (F.col("q.n_words") < MIN_WORDS) | (100 * F.col("q.n_repeat_words") > 50 * F.col("q.n_words"))
    same = F.col("s.lang").eqNullSafe(F.col("e.lang")) & F.col("s.source").eqNullSafe(F.col("e.source"))
    return (scored.alias("s").join(ends, same, "left")
            .select("doc", "q.*", failed.alias("base_failed"),
                    (~failed & F.coalesce(inside, F.lit(False))).alias("kept")))
