"""Exact duplicates, source divergences and filter interactions against plain versions."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillcast.llm import divergence, exact, interactions
from tillcast.session import fresh_path

COLUMNS = "doc_id long, text string, lang string, source string"


def corpus(seed=3):
    """Texts made up for the tests: copies, blanks, odd white space, capitals, symbols, one very long text."""
    rng = random.Random(seed)
    words = [f"w{chr(97 + i % 26)}{'é' * (i % 3)}{chr(97 + i // 26)}" for i in range(90)]
    texts = ["", None, " ", "\t\n", "a  b", "a b", "a b", "AB CD", " ".join(rng.choices(words, k=60_000))]
    for _ in range(60):
        text = " ".join(rng.choices(words, k=rng.choice([3, 40, 55, 300])))
        texts += [text, text.replace(" ", "\t\r\n", 3), text.upper() if rng.random() < 0.3 else text + " #1|2"]
    rows = [(i, t, rng.choice(["en", "de", None]), rng.choice(["a", "b", "b", "b", "é", None, ""]))
            for i, t in enumerate(texts * 2)]
    rng.shuffle(rows)
    return rows + rows[:5] + [(None, "a b", "en", "a"), (None, None, None, None)]


@pytest.mark.parametrize("digest", [F.xxhash64, lambda content: F.length(content).cast("long")])
def test_exact_duplicates_equal_plain_comparison(spark, digest):
    """Also with a digest that many different chunks share."""
    rows = corpus()
    groups = defaultdict(list)
    even = lambda text: re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
    for number, text, *_ in rows:
        groups[even(text)].append(number)
    smallest = lambda ids: min(ids, key=lambda i: (i is None, i or 0))
    want = Counter((i, smallest(groups[even(t)]), len(groups[even(t)]), hashlib.sha256(even(t).encode()).hexdigest())
                   for i, t, *_ in rows)
    docs = spark.createDataFrame(rows, COLUMNS).repartition(5).withColumn("row", F.lit("a clashing name"))
    found = exact.exact_duplicates(docs, digest).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == want
    assert Counter(r.text_sha256 for r in found if r.kept) == Counter({hashlib.sha256(t.encode()).hexdigest() for t in groups})
    assert exact.exact_duplicates(docs.filter("false")).count() == 0


def test_chunks_follow_the_content():
    data = np.random.default_rng(1).integers(0, 256, 3 * exact.PIECE, dtype=np.uint8).tobytes()
    ends = exact.chunk_ends(data)
    sizes = np.diff([0, *ends])
    assert ends[-1] == len(data) and sizes[:-1].min() >= exact.LEAST and sizes.max() <= exact.MOST
    moved = exact.chunk_ends(b"in front " + data)  # soon falls into step with the cuts of the same passage
    assert len(set(ends) - {e - 9 for e in moved}) < 10
    assert exact.chunk_ends(b"") == [] and exact.chunk_ends(b"short") == [5]
    assert exact.chunk_ends(b"a" * 40_000)[-1] == 40_000


def plain_divergences(rows, least, top):
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    for lang, seen in documents.items():
        kept = [t for t, n in seen.items() if n >= least]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10 ** 9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        groups = {source: c for (of, source), c in counts.items() if of == lang}
        p, whole = {s: shares(c) for s, c in groups.items()}, shares(sum(groups.values(), Counter()))
        apart = lambda x, y: (x - y) ** 2 // (x + y)
        for s in groups:
            pairs = [(-sum(apart(p[s][t], p[o][t]) for t in kept), o.encode()) for o in groups if o != s]
            terms = [(-apart(p[s][t], whole[t]), t.encode()) for t in kept if groups[s][t] and p[s][t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                yield from ((lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1))


@pytest.mark.parametrize("cells", [1 << 21, 40])
def test_divergences_equal_plain_sums(spark, cells):
    """In one block of terms and in many."""
    rows = corpus() + [(900, "only a few words", "xx", "a"), (901, "1 2 3", "xx", "b")]
    docs = spark.createDataFrame(rows, COLUMNS)
    found = sorted(map(tuple, divergence.source_divergences(docs, min_documents=4, top_terms=5, cells=cells).collect()))
    assert found == sorted(plain_divergences(rows, 4, 5))
    assert divergence.source_divergences(docs.filter("false")).count() == 0


def test_equal_subtrees_are_walked_once():
    counts = np.array([[0] * 1024, [0] * 1023 + [5]])
    roots, levels, leaves = divergence.trees(counts)
    assert all(len(level) == 2 for level in levels)  # the empty subtree and the one with the last term
    _, a, b, times = divergence.walk(roots[0], roots[1:], levels, leaves)
    assert sorted(zip(a.tolist(), b.tolist(), times.tolist())) == [(0, 0, 1023), (0, 5, 1)]


def plain_interactions(rows, labels):
    smallest, parts, report = {}, defaultdict(list), {}
    for number, text, *_ in rows:
        smallest[text or ""] = min(smallest.get(text or "", 2 ** 63), 2 ** 63 if number is None else number)
    for number, text, _, source in rows:
        text, fails = text or "", set()
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails |= {"A"} if len(words) < 50 else set()
        fails |= {"B"} if 100 * len(set(words)) < 65 * len(words) else set()
        fails |= {"C"} if 100 * len(re.findall("[A-Z]", text)) > 5 * len(text) else set()
        fails |= {"D"} if re.search(r"[#$%&*|]", text) else set()
        fails |= {"E"} if smallest[text] < (2 ** 63 if number is None else number) else set()
        parts[source or ""].append((fails, *labels.get(number, (0, 0))))
    for part, docs in parts.items():
        total = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = docs
            for step, one in enumerate(order, 1):
                gone = [d for d in left if one in d[0]]
                left = [d for d in left if one not in d[0]]
                total[one] += len(gone)
                report[part, order, step] = (len(left), len(gone), sum(one in d[0] for d in docs) - len(gone), sum(
                    d[0] == {one} for d in docs), sum(d[1] == 1 for d in gone), sum(d[2] == 1 for d in gone))
        report |= {k: (*v, total[k[1][k[2] - 1]]) for k, v in report.items() if k[0] == part}
    return report


@pytest.mark.parametrize("order, in_memory", [("doc_id", 4), ("doc_id desc", 0)])
def test_interactions_equal_plain_filtering(spark, order, in_memory):
    """In several micro-batches, with smaller ids first and last, and with either kind of state."""
    rows = corpus()
    labels = {i: (int(i % 3 == 0), int(i % 7 == 0)) for i in range(0, 300, 2)}
    path = fresh_path(spark, "documents")
    for part in range(6):  # files are read in the order in which they were written
        docs = spark.createDataFrame(rows, COLUMNS).withColumn("part", F.expr(f"ntile(6) over (order by {order})"))
        docs.filter(F.col("part") == part + 1).drop("part").coalesce(1).write.mode("append").parquet(path)
    marks = spark.createDataFrame([(i, *x) for i, x in labels.items()], "doc_id long, quality int, toxic int")
    found = interactions.filter_interactions(
        interactions.document_stream(spark, path, in_memory_gigabytes=in_memory), marks).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r[3:]) for r in found} == plain_interactions(rows, labels)


def test_no_documents_give_no_interactions(spark):
    path = fresh_path(spark, "documents")
    spark.createDataFrame([], COLUMNS).write.parquet(path)
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert interactions.filter_interactions(interactions.document_stream(spark, path), marks).count() == 0
