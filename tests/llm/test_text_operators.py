"""Quality rules, language identification, near-duplicates and BPE on small invented texts."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillcast.llm import bpe, graph, jobs, language, quality, simhash

#: Invented texts with odd cases: null, empty, blank, no letters, one very long word, a repeated row.
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "12 ½ --- 34"), (5, "ab" * 4000), (6, "one two three"), (6, "one two three")]


def frame(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema)


def test_text_counts():
    assert quality.text_counts(None) == quality.text_counts("") == (0, 0, 0, 0, 0, 0)
    assert quality.text_counts("a b\na b\n\n \n#é x") == (5, 8, 1, 1, 0, 3)
    assert quality.text_counts("a b c a b c d")[4] == 6
    assert quality.text_counts("x x x x")[4] == 4
    assert quality.text_counts("a b c d e a b c")[4] == 6


def test_quality_limits_follow_the_source(spark):
    rng = random.Random(3)
    prose = lambda: " ".join(rng.choice(["river", "stone", "house", "of", "the", "winter"]) + str(rng.randrange(99)) for _ in range(80))
    rows = [(i, prose(), "en", "a", "clash") for i in range(60)]
    rows += [(100, " ".join(w + "###" for w in prose().split()), "en", "a", None), (101, "few words", "en", None, None),
             (102, None, None, "a", None)]
    docs = frame(spark, rows, "doc_id long, text string, lang string, source string, kept string")
    found = {r.doc.doc_id: (r.base_failed, r.kept) for r in quality.quality_rules(docs).collect()}
    assert all(found[i] == (False, True) for i in range(60))
    assert found[100] == (False, False) and found[101] == found[102] == (True, False)
    assert quality.quality_rules(docs.limit(0)).count() == 0


def test_a_large_source_of_repeated_lines_keeps_none_of_them(spark):
    rng = random.Random(8)
    line = lambda: " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(8))
    def text(repeated):
        lines = [line() for _ in range(20 - repeated)]
        return "\n".join(lines + lines[:1] * repeated)
    rows = [(i, text(0), "en", f"clean{i % 3}") for i in range(120)]
    rows += [(1000 + i, text(9 if i % 5 < 2 else 0), "en", "spam") for i in range(400)]  # made up: two fifths are spam
    found = quality.quality_rules(frame(spark, rows, "doc_id long, text string, lang string, source string"), carry=["doc_id"])
    kept = {r.doc.doc_id for r in found.filter("not base_failed and kept").collect()}
    assert kept == {r[0] for r in rows if r[0] < 1000 or r[0] % 5 >= 2}
    assert found.filter("base_failed").count() == 0


def test_sketch_quartiles_are_close(spark):
    rows = spark.range(1, 10_001).select(F.lit("s").alias("share"), F.col("id").cast("double").alias("value"))
    q = quality.quartiles(quality.sketch(rows.withColumn("g", F.lit(1)), "g"), "g").first()
    assert abs(q.q1 / 2500 - 1) < 0.02 and abs(q.q3 / 7500 - 1) < 0.02 and q.total == 10_000


def all_segmentations(word, odds):
    """Sum over every way to cut the word, by plain recursion."""
    if not word:
        return 1.0
    return sum(odds[word[:n]] * all_segmentations(word[n:], odds) for n in range(1, len(word) + 1) if word[:n] in odds)


def test_forward_pass_sums_all_segmentations():
    names = ["a", "b", "ab", "ba", "aba", "bb"]
    pieces = language.Pieces(names)
    odds = np.array([[0.01], [0.2], [0.1], [0.3], [0.15], [0.14], [0.1]])
    plain = dict(zip(names, odds[1:, 0])) | {"c": 0.01}
    words = ["a", "abab", "bbaba", "acb", "c", "abbaabba"]
    alpha, (first, lengths, *_), _ = language.forward(pieces, odds, words)
    assert np.allclose(alpha[first + lengths][:, 0], [all_segmentations(w, plain) for w in words])
    counts = language.expected_counts(pieces, odds, ["ab"], np.array([[1.0]]))[:, 0]
    assert np.isclose(counts[3], 0.3 / (0.3 + 0.02)) and np.isclose(counts[1], 0.02 / 0.32)


def test_long_words_are_scored_whole():
    """Their likelihood would vanish unscaled, and segmentations cross every place where it is scaled."""
    pieces = language.Pieces(["a", "b", "ab", "bba"])
    odds = np.array([[1e-9, 1e-3], [1e-7, 0.1], [1e-8, 0.2], [1e-6, 0.3], [1e-5, 0.1]])
    word = "abbac" * 300
    plain = dict(zip(["a", "b", "ab", "bba"], odds[1:])) | {"c": odds[0]}
    ways, scale = [np.ones(2)], np.zeros(2)
    for end in range(1, len(word) + 1):
        ways.append(sum(ways[end - n] * plain[word[end - n:end]] for n in range(1, min(end, 3) + 1) if word[end - n:end] in plain))
        scale, ways = scale + np.log(ways[-1]), [w / ways[-1] for w in ways] if end < 3 else [None] * (end - 2) + [w / ways[-1] for w in ways[-3:]]
    found = language.LanguageModel(["x", "y"], pieces, odds).word_scores(["a", word, "ab"])
    assert np.allclose(found[1], scale) and np.allclose(found[2], np.log(odds[3] + odds[1] * odds[2]))


def test_languages_of_held_out_texts(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    found = jobs.language_report(spark, sf01).join(docs, "doc_id").filter("held_out and lang is not null")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_language_of_odd_texts(spark):
    docs = frame(spark, [(i, f"the house is {i}", "en") for i in range(9)] + [(20 + i, f"das haus ist {i}", "de") for i in range(9)],
                 "doc_id long, text string, lang string")
    model = language.train(docs, jobs.language_vocabulary())
    odd = frame(spark, ODD)
    rows = odd.select("doc_id", language.identify(odd, model).alias("x")).collect()
    assert len(rows) == len(ODD)
    assert all((r.x.lang_pred == "und") == (r.doc_id < 5) and 0 <= r.x.score <= 1 for r in rows)
    nothing = language.train(docs.limit(0), jobs.language_vocabulary())
    assert odd.select(language.identify(odd, nothing).alias("x")).filter("x.lang_pred = 'und'").count() == len(ODD)


def test_language_stage_rejects_unknown_languages_and_fills_labels(spark):
    import corpus_pipeline
    rng = random.Random(6)
    words = {"en": "the house and river with of old stone was there under winter morning light",
             "de": "das haus und der fluss mit einem alten stein war dort unter dem winter morgen",
             "fi": "talo joki vanha kivi oli siellä talven aamun valossa että mutta kuitenkin yhdessä"}
    say = lambda lang: " ".join(rng.choices(words[lang].split(), k=80))
    rows = [(i, say(lang), lang) for i, lang in enumerate(["en", "de"] * 20)]
    rows += [(100, say("en"), None), (101, say("de"), None), (102, say("fi"), None), (103, "12 34", "en")]
    for known in (("en", "de"), ("en",)):
        docs = frame(spark, [r for r in rows if r[2] in (*known, None)], "doc_id long, text string, lang string")
        kept = corpus_pipeline.language_stage(spark, docs, "")
        assert kept.columns == docs.columns
        want = {r[0]: r[2] for r in rows[:40] if r[2] in known} | {100: "en"} | ({101: "de"} if "de" in known else {})
        assert {r.doc_id: r.lang for r in kept.collect()} == want


def test_language_stage_learns_from_every_labelled_text(spark):
    import corpus_pipeline
    latin, cyrillic = "kuća i reka pored starog kamena", "кућа и река поред старог камена"
    ids = [r.id for r in spark.range(2500).orderBy(F.xxhash64("id")).collect()]
    docs = frame(spark, [(i, latin if at < 2000 else cyrillic, "sr") for at, i in enumerate(ids)], "doc_id long, text string, lang string")
    assert corpus_pipeline.language_stage(spark, docs, "").count() == 2500


def components_of(links):
    root = {}
    def top(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x
    for a, b in links:
        a, b = top(a), top(b)
        root[max(a, b)] = min(a, b)
    return {x: top(x) for x in list(root)}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 150), (150, 200)]
    found = graph.components(frame(spark, links, "a long, b long"))
    assert dict(map(tuple, found.collect())) == components_of([x for x in links if x[0] != x[1]])
    assert graph.components(frame(spark, [], "a long, b long")).count() == 0


@pytest.mark.parametrize("block", [2000, 8])
def test_near_links_join_what_all_pairs_join(spark, block):
    rng = np.random.default_rng(5)
    centres = rng.integers(-2 ** 63, 2 ** 63 - 1, 12)
    marks = {int(c ^ np.bitwise_or.reduce(np.int64(1) << rng.integers(0, 64, rng.integers(1, 7)))) for c in centres for _ in range(25)}
    marks = sorted(marks)
    pairs = [(i, j) for i, a in enumerate(marks) for j in range(i) if ((a ^ marks[j]) % 2 ** 64).bit_count() <= 4]
    table = frame(spark, list(enumerate(marks)), "id long, print long")
    links = [tuple(r) for r in simhash.near_links(table, 4, block).collect()]
    assert components_of(links) == components_of(pairs)
    assert len(links) < 40 * len(marks)


def test_byte_sets_serve_every_choice():
    from itertools import combinations
    for shared in range(1, 9):
        sets = [set(s) for s in simhash.byte_sets(shared)]
        assert all(any(s <= set(c) for s in sets) for c in combinations(range(8), shared))


def test_near_duplicates_of_odd_texts(spark):
    found = defaultdict(list)
    for r in simhash.near_duplicates(frame(spark, ODD)).collect():
        found[r.doc_id].append((r.fingerprint, r.component_id))
    assert found[1] == found[2] == found[3] == [(0, 1)]
    assert len(found[6]) == 2 and len(set(found[6])) == 1
    assert simhash.near_duplicates(frame(spark, [])).count() == 0


def test_fingerprints_equal_bitwise_counts():
    import xxhash
    text = "The  quick brown\u00a0fox jumps over THE lazy dog the quick brown fox".replace("THE", "THE\t")
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text).replace("\t", " ").split(" ") if w]
    runs = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(len(words) - 3)]
    want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in runs) > len(runs))
    assert simhash.fingerprint(text.encode(), 4) % 2 ** 64 == want


def test_an_id_with_two_texts_loses_only_the_repeated_one(spark):
    import corpus_pipeline
    long = [" ".join(f"{word}{i}" for i in range(40)) for word in ("one", "two", "three")]
    docs = frame(spark, [(1, long[0]), (2, long[0]), (2, long[1]), (3, long[2]), (None, long[2])])
    kept = corpus_pipeline.near_duplicate_stage(spark, docs, "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(1, long[0]), (2, long[1]), (3, long[2]), (None, long[2])], key=str)


def test_documents_without_any_label_pass_unjudged(spark):
    import corpus_pipeline
    docs = frame(spark, [(i, f"the house is {i}", None) for i in range(9)], "doc_id long, text string, lang string")
    assert corpus_pipeline.language_stage(spark, docs, "").count() == 9


def test_very_long_words_equal_the_tokenizers_library():
    from tokenizers import Tokenizer
    path = jobs.byte_pair_vocabulary()
    library, own = Tokenizer.from_file(path), bpe.read_vocabulary(path)
    rng = random.Random(4)
    for letters, size in (("abcdefghijklmnopqrstuvwxyzABCDEFGHIJ", 300_000), ("a", 5001), ("the", 2000), ("漢é", 1500)):
        word = "".join(rng.choices(letters, k=size))
        assert np.frombuffer(own.encode([word])[0], "<i4").tolist() == library.encode(word, add_special_tokens=False).ids


def test_tokens_equal_the_tokenizers_library(spark):
    from tokenizers import Tokenizer
    path = jobs.byte_pair_vocabulary()
    library, own = Tokenizer.from_file(path), bpe.read_vocabulary(path)
    letters = [chr(c) for c in range(32, 127)] + list("éß \n\t\r\x85\xa0　漢かな한٣½ⅷ́😀\U00010940\x1c")
    rng = random.Random(1)
    texts = ["", "a" * 3000, "x<|endoftext|> y<|endoftext|>", "don't we'll  go\n\n "] + [
        "".join(rng.choices(letters, k=rng.randint(1, 50))) for _ in range(1500)]
    got = [np.frombuffer(x, "<i4").tolist() for x in own.encode(texts)]
    assert got == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    rows = frame(spark, [*enumerate(texts), (-1, None)]).withColumn("ids", bpe.encoded(spark, F.col("text"), own))
    back = rows.withColumn("back", bpe.decoded(spark, F.col("ids"), own))
    assert back.filter("back != coalesce(text, '')").count() == 0 and back.count() == len(texts) + 1
    broken = frame(spark, [(1, [int(own.byte_ids[0xC3])]), (2, None), (3, [-5, 10 ** 6])], "doc_id long, ids array<int>")
    assert [r.t for r in broken.select(bpe.decoded(spark, F.col("ids"), own).alias("t")).collect()] == ["�", None, ""]
