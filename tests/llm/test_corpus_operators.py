"""Mixing, sharding, vector search, archives, chat windows, licences and the pipeline on small invented rows."""

import random

import numpy as np
from pyspark.sql import functions as F

from tillcast.llm import chat, licenses, mixing, sharding, topk, warc
from tillcast.session import fresh_path


def mixture(spark, sizes, **options):
    """Tokens taken per (domain, language, source), from documents of ten words each."""
    rows = [(n, "w " * 10, *path) for path, size in sizes.items() for n in range(hash(path) % 1000 * 1000, hash(path) % 1000 * 1000 + size)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string, lang string, source string")
    taken = mixing.mix(docs, [F.col("domain"), F.col("lang"), F.col("source")], **options)
    return {tuple(r)[:3]: r.n for r in taken.groupBy("doc.domain", "doc.lang", "doc.source").agg((10 * F.count("*")).alias("n")).collect()}


def test_shortage_goes_to_siblings_before_ancestors(spark):
    sizes = {("web", "en", "a"): 100, ("web", "en", "b"): 5, ("web", "de", "c"): 100, ("book", "en", "d"): 100}
    got = mixture(spark, sizes, weights={("web",): 1, ("book",): 1}, total=800, max_epochs=1)
    assert got == {("web", "en", "a"): 150, ("web", "en", "b"): 50, ("web", "de", "c"): 200, ("book", "en", "d"): 400}
    got = mixture(spark, {("web", "en", "a"): 5, ("web", "de", "b"): 10, ("book", "en", "c"): 100}, weights={}, total=600, max_epochs=2)
    assert got == {("web", "en", "a"): 100, ("web", "de", "b"): 200, ("book", "en", "c"): 300}


def test_texts_of_weight_zero_hold_no_budget(spark):
    sizes = {("web", "en", "a"): 10, ("web", "en", "b"): 100, ("web", "de", "c"): 100, ("book", "en", "d"): 100}
    got = mixture(spark, sizes, weights={("web", "en", "b"): 0, ("web", "de"): 0}, total=800, max_epochs=1)
    assert got == {("web", "en", "a"): 100, ("book", "en", "d"): 700}


def test_epochs_repeat_whole_sources_in_a_seeded_order(spark):
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("one two").alias("text"), F.lit(None).cast("string").alias("s"),
                                  F.lit(9).alias("epoch"))
    take = lambda seed: sorted(r.doc.doc_id for r in mixing.mix(docs, [F.col("s")], {}, total=130, seed=seed).collect())
    one, other = take(1), take(2)
    assert one == take(1) != other and len(one) == len(other) == 65 and set(one) == set(range(50))
    assert mixing.mix(docs.limit(0), [F.col("s")], {}).count() == 0
    assert mixing.mix(docs.withColumn("text", F.lit(None).cast("string")), [F.col("s")], {}).count() == 0


def test_shards_are_even_and_stable(spark):
    names = [f"s{i}" for i in range(10)]
    table = sharding.lookup_table(names, 1009)
    sizes = np.bincount(table)
    assert len(sizes) == 10 and sizes.max() - sizes.min() <= 1
    fewer = sharding.lookup_table(names[:-1], 1009)
    assert sum(a != b for a, b in zip(table, fewer) if a != 9) < 0.2 * 1009
    docs = spark.createDataFrame([(1, "x"), (1, "x"), (None, "y")], "doc_id long, shard string")
    rows = sharding.sharded(docs, F.col("doc_id"), names).collect()
    assert len(rows) == 3 and len({r.shard for r in rows if r.doc.doc_id == 1}) == 1


def test_top_products_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = {i: rng.integers(-3, 4, 6).tolist() for i in range(120)} | {200: [1, 2], 201: [3, -4]}
    rows = [(i, [float(x) for x in v]) for i, v in vectors.items()]
    rows += [(300, None), (301, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (302, [float("nan")] * 6), (None, [9.0] * 6), (7, list(rows[7][1]))]
    table = spark.createDataFrame(rows, "id long, vec array<double>")
    found = topk.top_products(table, F.col("id") % 10 == 0, 4, query_rows=5, vector_rows=16).collect()
    got = {(r.query_id, r["rank"]): (r.id, r.score) for r in found}
    want = {}
    for q in (i for i in vectors if i % 10 == 0):
        scores = sorted((-int(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q and len(v) == len(vectors[q]))
        want |= {(q, n): (i, -s) for n, (s, i) in enumerate(scores[:4], 1)}
    assert got == want
    assert topk.top_products(table.limit(0), F.lit(True), 4).count() == 0


def test_only_listed_and_reaching_vectors_are_scored_in_full():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 64))
    vectors = np.floor(40 * (centres[rng.integers(0, 40, 2000)] + 0.3 * rng.normal(size=(2000, 64))))
    queries, k = vectors[:20], 5
    scores = queries @ vectors.T
    row, column, listed = topk.listed_scores(queries, vectors, k)
    assert len(row) == 20 * k and (listed == scores[row, column]).all()
    cutoff = np.sort(listed.reshape(20, k), axis=1)[:, 0]
    row, column, reaching = topk.reaching_scores(queries, vectors, cutoff)
    assert (reaching == scores[row, column]).all() and len(row) < 0.1 * scores.size
    assert set(zip(*np.nonzero(scores >= cutoff[:, None]))) <= set(zip(row, column))


def test_rows_that_share_an_id_are_all_compared(spark):
    rows = [(0, [1.0, 2.0]), (0, [3.0, 1.0]), (1, [5.0, 5.0]), (1, [4.0, 0.0]), (2, [0.0, 1.0])]
    vectors = spark.createDataFrame(rows, "id long, vec array<double>")
    want = []
    for at, (number, vec) in enumerate(rows):
        scores = sorted((-int(np.dot(vec, v)), i) for j, (i, v) in enumerate(rows) if j != at)[:3]
        want += [(number, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)] if number == 0 else []
    assert sorted(map(tuple, topk.top_products(vectors, F.col("id") == 0, k=3).collect())) == sorted(want)


def test_archives_hold_every_page(spark):
    big = "é" * 700
    pages = [(1, "http://a/ b\n", big), (2, None, big), (3, "u", None), (4, "u", "small"), (5, "u", "small"), (9, "u", big)]
    pages += [(100 + i, "u", f"page {i} " * 300) for i in range(40)]
    path = fresh_path(spark, "pages")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path, "2024-01-01T00:00:00Z")
    found = {r.record_id: r for r in warc.read_archives(spark, path).collect()}
    assert len(found) == len(pages) and not any(r.error for r in found.values())
    assert [found[f"page:{i}"].type for i in (1, 2, 9, 4, 5)] == ["revisit", "revisit", "response", "response", "response"]
    assert found["page:1"].refers_to == "page:9" and found["page:1"].payload_bytes == 1400 and found["page:1"].payload is None
    assert found["page:3"].payload_bytes == 0
    assert all(bytes(found[f"page:{i}"].payload).decode() == html for i, _, html in pages[6:])


def test_damaged_records_say_why():
    import hashlib
    import zstandard
    good = warc.record("page:1", "u", "2024-01-01T00:00:00Z", b"text", hashlib.sha1(b"text").digest(), 4, None)
    assert "error" not in warc.parse(good)
    # deliberately corrupted records
    assert "digest" in warc.parse(good.replace(b"text\r\n", b"tixt\r\n"))["error"]
    assert "Content-Length" in warc.parse(good + b"x")["error"]
    assert "missing header warc-date" in warc.parse(good.replace(b"WARC-Date", b"X-Date"))["error"]
    frame = zstandard.ZstdCompressor(write_checksum=True).compress(good)
    assert [r.get("error") for r in warc.read_archive(frame + frame)] == [None, None]
    assert "frame" in list(warc.read_archive(frame + frame[:-9]))[1]["error"]
    assert list(warc.read_archive(b"")) == []
    broken = frame[:20] + bytes(20) + frame[40:]
    for gap in (b"", warc.EMPTY_FRAME):
        errors = [r.get("error") for r in warc.read_archive(gap.join([frame, broken, frame, frame]))]
        assert [e is None for e in errors] == [True, False, True, True]


def test_chat_windows_round_trip_within_budget(spark):
    rng = random.Random(4)
    # made-up turns, some of which imitate control strings
    say = lambda: " ".join(rng.choice(["ok", "<|end|>", "<\\|turn|>", "</s>", "[INST]", "é", "a\nb", "<"]) for _ in range(rng.randrange(12)))
    turns = [(c, t, ["system", "user", "assistant"][0 if t == 0 and c % 2 else 1 + t % 2], say()) for c in range(8) for t in range(9)]
    turns += [(50, None, None, None), (50, 1, "assistant", "last"), (50, 1, "assistant", "last")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = {r.conv_id: r for r in chat.formatted(table, budget=60, history=20).select(
        "conv_id", "windows", F.flatten(F.transform("windows", chat.read_turns)).alias("turns"),
        F.flatten(F.transform("windows", chat.read_targets)).alias("targets")).collect()}
    for conv in range(8):
        want = [(r, t) for c, _, r, t in turns if c == conv]
        assert [tuple(t) for t in rows[conv].turns] == want
        assert rows[conv].targets == [t for r, t in want if r == "assistant"]
        assert len(rows[conv].windows) > 1
        if conv % 2:
            assert all(w.text.startswith("<|turn|>system") for w in rows[conv].windows)
    assert [tuple(t) for t in rows[50].turns] == [("assistant", "last")] * 2 + [("", "")]
    assert chat.formatted(table.limit(0)).count() == 0


def test_licences_by_notice_and_by_nearest_directory(spark):
    mit, apache = "Released under the MIT License.", "Licensed under the Apache License, Version 2.0."
    rows = [("r/LICENSE", mit), ("r/a/b/COPYING.txt", apache), ("r/x.py", "print"), ("r/a/y.py", ""), ("r/a/b/c/z.py", None),
            ("r/a/b/own.py", f"code\n{mit}\nmore"), ("s/q.py", "the river of the house"), (None, "x"), ("top.py", mit)]
    table = spark.createDataFrame([(p, t, "clash") for p, t in rows], "path string, text string, licence string")
    got = {r.file.path: (r.licence, r.origin, r.declared_in) for r in licenses.licensed(table).collect()}
    assert got == {
        "r/LICENSE": ("MIT", "notice", None), "r/a/b/COPYING.txt": ("Apache-2.0", "notice", None),
        "r/x.py": ("MIT", "directory", "r"), "r/a/y.py": ("MIT", "directory", "r"),
        "r/a/b/c/z.py": ("Apache-2.0", "directory", "r/a/b"), "r/a/b/own.py": ("MIT", "notice", None),
        "s/q.py": (None, None, None), None: (None, None, None), "top.py": ("MIT", "notice", None)}
    assert licenses.licensed(table.limit(0)).count() == 0


def test_standard_licences_and_headers_are_named():
    import textwrap
    texts = dict(licenses.standard_templates()[len(licenses.NOTICES):])
    notices = licenses.Notices(licenses.standard_templates(), {t: 900 for t in "the of and to in is a or this".split()}, 1000, 0.7)
    owner = "Copyright (c) 2020, A. Person\nAll rights reserved.\n\n"  # made up
    for licence, text in texts.items():
        assert notices.scan(owner + textwrap.fill(text, 70))[1] == licence
    header = """
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version {} of the License, or
 * (at your option) any later version."""
    code = "\n".join(f"value{i} = read(file{i})" for i in range(300))
    assert [notices.scan(f"/* {owner}{header.format(v)} */\n{code}")[1] for v in (2, 3)] == ["GPL-2.0", "GPL-3.0"]
    assert notices.scan(f"{code}\n{textwrap.fill(texts['MIT'], 60)}\n{code}")[1] == "MIT"
    assert notices.scan(owner)[1] == "proprietary" and notices.scan(code) == notices.scan("") == (0.0, None)


def test_pipeline_keeps_columns_and_whole_texts(spark, data_root):
    import corpus_pipeline
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    kept = corpus_pipeline.near_duplicate_stage(spark, corpus_pipeline.quality_stage(spark, docs, ""), "")
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    assert kept.exceptAll(docs).count() == 0
    assert corpus_pipeline.run(spark, f"{data_root}/sf0.001").filter("n_tokens > 0").count() > 0
