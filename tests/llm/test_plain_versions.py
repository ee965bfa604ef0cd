"""Licence scan, mixing budgets, lookup table and chat windows against plain versions of the same rules."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillcast.llm import chat, licenses, mixing, sharding


def plain_cosine(a, b, weight):
    dot = sum(n * b[t] * weight(t) ** 2 for t, n in a.items())
    return dot / math.prod(math.sqrt(sum((n * weight(t)) ** 2 for t, n in x.items())) for x in (a, b))


def plain_scan(templates, found, total, least, text):
    """Scores of all templates of the first rank that has any, from every passage."""
    known = {t for _, template in templates for t in licenses.terms(template)}
    weight = lambda t: math.log((total + 1) / (found.get(t, 0) + 1 if t in known else 1)) + 1
    words, lines = licenses.terms(text), [licenses.terms(line) for line in text.split("\n")]
    ranks = {0: [], 1: [], 2: []}
    for licence, template in templates:
        count = Counter(licenses.terms(template))
        size = count.total()
        step = max(size // licenses.STEPS, 1)
        passages = [words, *lines, *(words[i:i + size] for i in range(0, max(len(words) - size, 0) + 1, step))]
        best = max((plain_cosine(Counter(p), count, weight) for p in passages if p), default=0)
        rank = 2 if licence == licenses.RESERVED else int(size <= licenses.NOTICE_TERMS)
        ranks[rank] += [(best, licence)] if best >= least else []
    return next((found for found in ranks.values() if found), [])


def test_licence_scan_equals_all_passages():
    rng = random.Random(8)
    vocabulary = [f"term{i}" for i in range(60)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    templates = [("long-a", text(licenses.NOTICE_TERMS + 30)), ("long-b", text(licenses.NOTICE_TERMS + 50)), ("short-a", text(6)),
                 ("short-b", text(9)), (licenses.RESERVED, text(3))]
    found = {t: rng.randrange(300) for t in vocabulary}
    notices = licenses.Notices(templates, found, 400, 0.7)
    hits = Counter()
    for _ in range(150):
        parts = [text(rng.randrange(12)) for _ in range(4)] + ["unknown words"]
        _, template = rng.choice(templates)
        words = template.split()
        for _ in range(len(words) // 8):  # a template with some of its terms changed
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        parts.insert(rng.randrange(4), re.sub(" ", lambda _: rng.choice(" \n") if len(words) > 20 else " ", " ".join(words)))
        passage = "\n".join(parts)
        score, licence = notices.scan(passage)
        want = plain_scan(templates, found, 400, 0.7, passage)
        assert score == pytest.approx(max(want, default=(0, None))[0])
        assert licence is None if not want else licence in {name for s, name in want if s > score - 1e-9}
        hits[licence] += 1
    assert len(hits) > 4


def plain_division(tokens, weights, total, epochs, path=()):
    """Leaf budgets below ``path``: parts by weight, and what a node cannot use goes to its siblings."""
    if path in tokens:
        return {path: min(total, tokens[path] * epochs)}
    usable = lambda node: sum(n * epochs for leaf, n in tokens.items() if leaf[:len(node)] == node)
    open_nodes = {leaf[:len(path) + 1] for leaf in tokens if leaf[:len(path)] == path}
    parts = {}
    while open_nodes:
        left = total - sum(parts.values())
        share = {n: left * weights.get(n, 1) / sum(weights.get(m, 1) for m in open_nodes) for n in open_nodes}
        short = {n for n in open_nodes if usable(n) <= share[n]}
        parts |= {n: usable(n) for n in short} or share
        open_nodes = open_nodes - short if short else set()
    return {leaf: n for node, part in parts.items() for leaf, n in plain_division(tokens, weights, part, epochs, node).items()}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_budgets_equal_repeated_redistribution(spark, seed):
    rng = random.Random(seed)
    tokens = {(a, b, c): rng.choice([3, 40, 500, 6000]) for a in "xyz" for b in "pq" for c in "klm" if rng.random() < 0.8}
    weights = {path[:n]: rng.choice([0.1, 1, 3]) for path in tokens for n in (1, 2, 3) if rng.random() < 0.6}
    leaves = spark.createDataFrame([(*path, n) for path, n in tokens.items()], "level0 string, level1 string, level2 string, tokens long")
    for total in (50, 5000, 10 ** 6):
        got = {tuple(r[:3]): r.budget for r in mixing.budgets(leaves, 3, weights, total, 2).select("level0", "level1", "level2", "budget").collect()}
        assert got == pytest.approx(plain_division(tokens, weights, total, 2))


def test_last_epoch_ends_at_the_document_that_reaches_the_budget(spark):
    rng = random.Random(6)
    sizes = {i: rng.randrange(1, 40) for i in range(300)}
    docs = spark.createDataFrame([(i, "w " * n) for i, n in sizes.items()], "doc_id long, text string")
    whole = sum(sizes.values())
    copies = Counter(r.doc.doc_id for r in mixing.mix(docs, [F.lit("a")], {}, total=whole + 777).collect())
    again = [sizes[i] for i in sizes if copies[i] == 2]
    assert set(copies.values()) == {1, 2} and len(copies) == 300
    assert sum(again) - max(again) < 777 <= sum(again)


def test_lookup_table_equals_turns_over_whole_permutations():
    import xxhash
    names, size = [f"s{i}" for i in range(7)], 101
    number = lambda name, seed, n: xxhash.xxh64_intdigest(name, seed) % n
    wishes = [[(number(s, 1, size) + i * (number(s, 2, size - 1) + 1)) % size for i in range(size)] for s in names]
    assert all(sorted(w) == list(range(size)) for w in wishes)
    owner, turn = {}, 0
    while len(owner) < size:
        owner[next(slot for slot in wishes[turn % 7] if slot not in owner)] = turn % 7
        turn += 1
    assert sharding.lookup_table(names, size) == [owner[slot] for slot in range(size)]


def test_chat_windows_fill_their_budget_and_keep_to_it(spark):
    rng = random.Random(3)
    # made-up turns
    turns = [(c, t, ["system", "user", "assistant"][0 if t == 0 and c % 2 else 1 + t % 2], "a, b " * rng.choice([0, 1, 3, 9, 15]))
             for c in range(12) for t in range(30)]
    size = {(c, t): len(re.findall(chat.TOKEN, text)) for c, t, _, text in turns}
    rows = chat.formatted(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), budget=60, history=20)
    for conv, windows in rows.collect():
        begun, system = 0, size[conv, 0] if conv % 2 else 0
        for window in windows:
            shown = window.text.count(chat.TURN)
            new = [size[conv, t] for t in range(begun, begun + shown - window.repeated)]
            tokens = len(re.findall(chat.TOKEN, re.sub(r"<\|turn\|>\w+<\|says\|>|<\|end\|>", " ", window.text)))
            assert tokens <= 60 or len(new) == 1 and system + new[0] > 60
            if begun == 0 and len(new) < 30:
                assert sum(new) + size[conv, len(new)] > 60
            begun += len(new)
        assert begun == 30
