"""The licence of every file: by notices in its text, or else by the nearest directory that declares one.

Passages of every text are compared with full licence texts and with notices by the cosine of sparse TF-IDF
vectors, however the lines are wrapped. A licence file declares its licence for its directory. Files without a notice of
their own inherit from the nearest ancestor directory, found by joins on paths.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from importlib.resources import files as package_files
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.llm.tables import packed, staged

TERM = re.compile(r"[^\W_]+(?:\.\d+)*")
LICENCE_FILE = r"(?i)(^|/)(un)?(licen[cs]e|copying|notice)([.-][^/]*)?$"

#: Reserves all rights unless a licence beside it grants some.
RESERVED = "proprietary"
#: Templates of more terms are full texts, which tell more than a notice within them.
NOTICE_TERMS = 100
#: Windows that begin within the length of a template.
STEPS = 32

_PROGRAM = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
            "published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
_COMMONS = ("By exercising the Licensed Rights, You accept and agree to be bound by the terms and conditions of this Creative "
            "Commons {} 4.0 International Public License.")

#: Licences and notices by which texts state them.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
                   "compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    *((f"GPL-{v}.0", _PROGRAM.format("program", "General", v)) for v in (2, 3)),
    *((f"LGPL-{v}", _PROGRAM.format("library", "Lesser General", v.removesuffix(".0"))) for v in ("2.1", "3.0")),
    ("AGPL-3.0", _PROGRAM.format("program", "Affero General", 3)),
    *((f"CC-{short}-4.0", _COMMONS.format(name)) for short, name in (
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
        ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))),
    (RESERVED, "All rights reserved."),
)


def terms(text: str) -> list[str]:
    return TERM.findall(text.lower())


def standard_templates() -> list[tuple[str, str]]:
    """The notices, and the full texts of common licences."""
    folder = package_files("tillcast.llm") / "licence_texts"
    full = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in sorted(folder.iterdir(), key=lambda f: f.name)}
    # the Affero licence is the GPL under another name, but for one section
    full["AGPL-3.0"] = re.sub(r"(?i)(GNU)\s+(General\s+Public)", r"\1 Affero \2", full["GPL-3.0"])
    return [*NOTICES, *full.items()]


def _sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0.0], np.cumsum(values)])


class Notices:
    """TF-IDF vectors of templates; ``found`` tells in how many of ``total`` texts a term occurs."""

    def __init__(self, templates: Sequence[tuple[str, str]], found: dict[str, int], total: int, least: float):
        self.rare, self.least = math.log(total + 1) + 1, least
        counts = [Counter(terms(text)) for _, text in templates]
        self.weights = {t: math.log((total + 1) / (found.get(t, 0) + 1)) + 1 for n in counts for t in n}
        self.rows = {t: i for i, t in enumerate(self.weights)}
        self.units = np.zeros((len(self.rows) + 1, len(templates)))  # the last row is for terms that no template has
        for at, count in enumerate(counts):
            for t, n in count.items():
                self.units[self.rows[t], at] = n * self.weights[t]
        self.units /= np.linalg.norm(self.units, axis=0)
        self.squares = self.units ** 2
        self.lengths = [n.total() for n in counts]
        self.licences = [licence for licence, _ in templates]
        ranks = [2 if licence == RESERVED else int(n <= NOTICE_TERMS) for licence, n in zip(self.licences, self.lengths)]
        self.ranks = [[at for at, rank in enumerate(ranks) if rank == r] for r in range(3)]

    def scan(self, text: str) -> tuple[float, str | None]:
        """The best cosine of a passage with a template, and its licence; nothing below the least one.

        Full texts go before notices, and a reservation of rights counts only without either. Passages are the
        whole text, every line, and windows as long as the template. Terms that no template has weigh like a
        term of no other text.
        """
        lines = [terms(line) for line in text.split("\n")]
        words = list(chain.from_iterable(lines))
        local = {t: i for i, t in enumerate(dict.fromkeys(words))}
        present = [self.rows[t] for t in local if t in self.rows]
        possible = self.squares[present].sum(axis=0) >= self.least ** 2 - 1e-9  # no passage can reach more of a template
        if not possible.any():
            return 0.0, None
        ids = np.fromiter((local[w] for w in words), np.int64, len(words))
        weight = np.array([self.weights.get(t, self.rare) for t in local])
        units = self.units[[self.rows.get(t, -1) for t in local]]
        lengths, ends = _sums(weight[ids] ** 2), np.cumsum([0, *map(len, lines)])
        for rank in self.ranks:
            best = 0.0, None
            for at in rank:
                if possible[at]:
                    score = self._closest(ids, weight, weight * units[:, at], lengths, ends, self.lengths[at], max(best[0], self.least))
                    best = max(best, (score, self.licences[at]), key=lambda s: s[0])
            if best[1]:
                return best
        return 0.0, None

    @staticmethod
    def _closest(ids, weight, gain, lengths, ends, size: int, least: float) -> float:
        """The best cosine among the passages, or 0 if all are below ``least``.

        Running sums give each passage a bound, exact where no term repeats; the best bounds are looked at first.
        """
        first = np.arange(0, max(len(ids) - size, 0) + 1, max(size // STEPS, 1))
        start = np.concatenate([first, ends[:-1], [0]])
        end = np.concatenate([np.minimum(first + size, len(ids)), ends[1:], [len(ids)]])
        start, end = start[end > start], end[end > start]
        products = _sums(gain[ids])
        bound = (products[end] - products[start]) / np.sqrt(lengths[end] - lengths[start]) + 1e-9
        near, best = np.flatnonzero(bound >= least), 0.0
        for i in near[np.argsort(-bound[near], kind="stable")]:
            if bound[i] <= best + 2e-9:
                break
            kinds, n = np.unique(ids[start[i]:end[i]], return_counts=True)
            best = max(best, float((n * gain[kinds]).sum() / np.linalg.norm(n * weight[kinds])))
        return best if best >= least else 0.0


def _term_files(files: DataFrame, templates: Sequence[tuple[str, str]]) -> tuple[dict[str, int], int]:
    """In how many texts each template term occurs, over all texts, and the number of texts."""
    wanted = {t for _, text in templates for t in terms(text)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                total.update(wanted.intersection(terms(text.as_py() or "")))
            total[""] += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], ["term", "n"])

    rows = files.select("text").mapInArrow(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    found = {r.term: r.n for r in rows}
    return found, found.pop("", 0)


def licensed(files: DataFrame, templates: Sequence[tuple[str, str]] | None = None, least: float = 0.7,
             carry: list[str] | None = None) -> DataFrame:
    """The licence of every file, from columns ``path`` and ``text``.

    Returns ``file`` (a struct of ``carry``, by default all columns), ``licence``, ``score`` (the cosine of its
    notice), ``origin`` (``notice``, ``directory`` or null) and ``declared_in``, the directory inherited from.
    ``templates`` are pairs of a licence and its text, by default the standard ones. A notice needs a cosine
    of ``least``. If a directory has several licence files, the best match counts, a reservation of rights
    last, and the first licence by name among equals.

    Null and empty texts have no notice. A null path has no directory, so it inherits nothing. Repeated
    rows are judged alike; an empty table gives an empty result.
    """
    templates = standard_templates() if templates is None else templates
    found, total = _term_files(files, templates)
    notices = files.sparkSession.sparkContext.broadcast(Notices(templates, found, total, least))
    result = T.StructType([T.StructField("score", T.DoubleType()), T.StructField("licence", T.StringType())])

    def scan(texts: pa.Array) -> pa.Array:
        rows = [notices.value.scan(t.as_py() or "") for t in texts]
        return pa.StructArray.from_arrays([pa.array([r[0] for r in rows], pa.float64()),
                                           pa.array([r[1] for r in rows], pa.string())], ["score", "licence"])

    declares = F.coalesce(F.col("path").rlike(LICENCE_FILE), F.lit(False))
    folder = F.regexp_replace(F.regexp_replace("path", "[^/]*$", ""), "/+$", "")
    kept = files.select(*[F.col(f"`{c}`") for c in (carry or files.columns)])
    scanned = staged(files.select(packed(kept, "file"), folder.alias("folder"), declares.alias("declares"),
                                  F.arrow_udf(scan, result)("text").alias("own")), "licence-notices")

    declared = scanned.filter("declares and own.licence is not null").groupBy("folder", "own.licence").agg(
        F.max("own.score").alias("score")).groupBy(F.col("folder").alias("above")).agg(
        F.min(F.struct((F.col("licence") == RESERVED).alias("last"), (-F.col("score")).alias("score"), "licence"))["licence"].alias("licence"))
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    climbed = scanned.select("folder").dropna().distinct().select("folder", F.explode(F.array_distinct(above)).alias("above"))
    nearest = staged(climbed.join(staged(declared, "declared-licences"), "above").groupBy("folder").agg(
        F.max_by(F.struct("licence", "above"), F.length("above")).alias("from")), "inherited-licences")

    own = F.col("own.licence").isNotNull()
    return scanned.join(nearest, "folder", "left").select(
        "file", F.coalesce("own.licence", "from.licence").alias("licence"), F.when(own, F.col("own.score")).alias("score"),
        F.when(own, "notice").when(F.col("from").isNotNull(), "directory").alias("origin"),
        F.when(~own, F.col("from.above")).alias("declared_in"))
