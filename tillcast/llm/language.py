"""Language identification by unigram piece models, summed over every segmentation of a word.

A fixed public vocabulary supplies the pieces. Each language has a probability for every piece, and
the likelihood of a word is the sum, over all ways to cut it into pieces, of the product of their
probabilities. A forward pass over the word's letters computes that sum without listing the cuts.
The probabilities are learned by expectation maximisation on word counts of labelled texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window as W

from tillcast.llm.tables import staged
from tillcast.llm.words import WordIndex, text_runs

LETTERS = re.compile(r"[^\W\d_]+")
#: Letters after which likelihoods are scaled, lest they vanish. The fit cuts longer words here; scores sum
#: all segmentations of whole words.
RUN = 24
#: Least probability of a piece. However many words are counted, the likelihood of RUN letters stays above zero.
RAREST = 1e-12
#: Letters scored at once, which bounds the memory for their pieces.
SCORED = 100_000
START = "▁"
UNDETERMINED = "und"


def words_of(text: str | None) -> list[str]:
    """Lower-cased runs of letters, each marked at the start of a word as the vocabulary marks it."""
    words = [START + w for w in LETTERS.findall((text or "").lower())]
    if not any(c.isalpha() for w in words for c in w):  # other numerals than digits are not letters
        return []
    return words


def read_pieces(path: str) -> list[str]:
    """The ordinary pieces of a sentencepiece vocabulary file, lower-cased, each once, in order."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    return list(dict.fromkeys(model.id_to_piece(i).lower() for i in ids
                              if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))))


class Pieces:
    """The vocabulary as a trie that matches every position of many words at once.

    Piece 0 stands for any single letter that the vocabulary lacks, so every word has a segmentation.
    """

    def __init__(self, pieces: list[str]):
        letters = sorted({c for p in pieces for c in p})
        self.letters = np.array([ord(c) for c in letters], np.uint32)
        self.size, self.longest = len(pieces) + 1, max(map(len, pieces), default=1)
        code, nodes, ends = {c: i + 1 for i, c in enumerate(letters)}, {}, {}
        self.width = len(letters) + 1
        for number, piece in enumerate(pieces, 1):
            node = 0
            for c in piece:
                node = nodes.setdefault(node * self.width + code[c], len(nodes) + 1)
            ends[node] = number
        self.steps = np.array(sorted(nodes), np.int64)
        self.nodes = np.array([nodes[k] for k in self.steps.tolist()], np.int32)
        self.ends = np.zeros(len(nodes) + 1, np.int32)
        self.ends[list(ends)] = list(ends.values())

    def match(self, words: list[str]):
        """Start and end position and piece of each match in the joined words, by offset in the word.

        Positions number the gaps between letters, one more per word than it has letters. Returns
        the first position of each word, the word lengths, and the matches grouped by offset.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        slot = np.minimum(np.searchsorted(self.letters, points), len(self.letters) - 1)
        codes = np.where(self.letters[slot] == points, slot + 1, 0)
        first = np.cumsum(lengths + 1) - lengths - 1
        offset = np.arange(len(points)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        left = np.repeat(lengths, lengths) - offset
        position = np.repeat(first, lengths) + offset
        at, node, depth, found = np.arange(len(points)), np.zeros(len(points), np.int64), 0, []
        single = np.zeros(len(points), bool)
        while len(at):
            step = node * self.width + codes[at + depth]
            slot = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            alive = (self.steps[slot] == step) & (codes[at + depth] > 0)
            at, node, depth = at[alive], self.nodes[slot[alive]].astype(np.int64), depth + 1
            piece = self.ends[node]
            hit = piece > 0
            found.append((at[hit], np.full(hit.sum(), depth), piece[hit]))
            if depth == 1:
                single[at[hit]] = True
            more = left[at] > depth
            at, node = at[more], node[more]
        unknown = np.flatnonzero(~single)
        found.append((unknown, np.ones(len(unknown), np.int64), np.zeros(len(unknown), np.int32)))
        at, depth, piece = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(offset[at], kind="stable")
        at, depth, piece = at[order], depth[order], piece[order]
        bounds = np.searchsorted(offset[at], np.arange(offset.max(initial=-1) + 2))
        return first, lengths, position[at], position[at] + depth, piece, bounds


def forward(pieces: Pieces, odds: np.ndarray, words: list[str]):
    """Likelihood of every prefix of every word, one column per language, with the matches used.

    Also returns the logarithms by which the words' likelihoods were scaled, zero up to RUN letters.
    """
    found = first, lengths, start, end, piece, bounds = pieces.match(words)
    alpha, scaled = np.zeros((int((lengths + 1).sum()), odds.shape[1])), np.zeros((len(words), odds.shape[1]))
    alpha[first] = 1
    longer = np.arange(len(words))
    for offset, (a, b) in enumerate(zip(bounds, bounds[1:])):  # matches that start at one offset end at distinct positions
        if offset and offset % RUN == 0:
            longer = longer[lengths[longer] > offset]
            at = first[longer] + offset
            scale = alpha[at]
            scaled[longer] += np.log(scale)
            for ahead in range(pieces.longest):
                inside = offset + ahead <= lengths[longer]
                alpha[at[inside] + ahead] /= scale[inside]
        alpha[end[a:b]] += alpha[start[a:b]] * odds[piece[a:b]]
    return alpha, found, scaled


def expected_counts(pieces: Pieces, odds: np.ndarray, words: list[str], counts: np.ndarray) -> np.ndarray:
    """How often each piece is expected in the segmentations of words up to RUN letters; ``counts`` is per word and language."""
    alpha, (first, lengths, start, end, piece, _), _ = forward(pieces, odds, words)
    beta = np.zeros_like(alpha)
    beta[first + lengths] = 1
    back = (np.repeat(first, lengths + 1) + np.repeat(lengths, lengths + 1) - np.arange(len(alpha)))[end]
    order = np.argsort(back, kind="stable")
    cuts = np.searchsorted(back[order], np.arange(back.max(initial=-1) + 2))
    for a, b in zip(cuts, cuts[1:]):  # matches that end equally far from the word's end start at distinct positions
        one = order[a:b]
        beta[start[one]] += beta[end[one]] * odds[piece[one]]
    share = np.repeat(counts / alpha[first + lengths], lengths + 1, axis=0)
    weight = alpha[start] * odds[piece] * beta[end] * share[start]
    return np.stack([np.bincount(piece, weight[:, k], pieces.size) for k in range(odds.shape[1])], axis=1)


@dataclass
class LanguageModel:
    """Languages, the vocabulary, and the probability of each piece in each language."""

    languages: list[str]
    pieces: Pieces
    odds: np.ndarray

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log-likelihood of each word in each language."""
        part = np.cumsum(np.fromiter(map(len, words), np.int64, len(words))) // SCORED
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(words)]
        scores = []
        for a, b in zip(cuts, cuts[1:]):
            alpha, (first, lengths, *_), scaled = forward(self.pieces, self.odds, words[a:b])
            scores.append(np.log(alpha[first + lengths]) + scaled)
        return np.concatenate(scores)


def labelled_sample(docs: DataFrame, texts_per_language: int) -> DataFrame:
    """At most ``texts_per_language`` labelled texts of every language, picked by a hash of ``doc_id``.

    Only ids and languages are ranked; texts are then read for the rows below each language's cut.
    """
    docs, key = docs.select("doc_id", "lang", "text").filter("lang is not null"), F.xxhash64("doc_id")
    ranked = docs.select("lang", key.alias("key"), F.pmod(key, F.lit(256)).alias("part"))
    for group in (("lang", "part"), ("lang",)):  # a frequent language is ranked in parts first
        ranked = (ranked.withColumn("place", F.row_number().over(W.partitionBy(*group).orderBy("key")))
                  .filter(F.col("place") <= texts_per_language + 1))
    cuts = ranked.groupBy("lang").agg(
        F.max(F.when(F.col("place") == texts_per_language + 1, F.col("key"))).alias("cut"))
    below = F.col("cut").isNull() | (key < F.col("cut"))
    return docs.join(staged(cuts, "language-cuts"), "lang").filter(below).select("lang", "text")


def labelled_words(docs: DataFrame, texts_per_language: int | None = None) -> DataFrame:
    """How often each word occurs in each language, in all labelled documents or in a bounded sample of them."""
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                found.update((lang, w[i:i + RUN]) for w in words_of(text.as_py()) for i in range(0, len(w), RUN))
            langs, words = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(words, pa.string()),
                                              pa.array(found.values(), pa.int64())], ["lang", "word", "n"])

    texts = (docs.filter("lang is not null").select("lang", "text") if texts_per_language is None
             else labelled_sample(docs, texts_per_language))
    return staged(texts.mapInArrow(count_words, "lang string, word string, n long")
                  .groupBy("lang", "word").agg(F.sum("n").alias("n")), "language-words")


def train(docs: DataFrame, vocabulary: str, texts_per_language: int = 2000, passes: int = 3) -> LanguageModel:
    """Learn a model from columns ``doc_id``, ``text`` and ``lang`` of labelled documents.

    The fit uses a bounded sample of labelled rows; see train_on_words for one that uses all.
    """
    return train_on_words(labelled_words(docs, texts_per_language), vocabulary, passes)


def train_on_words(counted: DataFrame, vocabulary: str, passes: int = 3) -> LanguageModel:
    """Learn a model from word counts by language (see labelled_words).

    They stay in Spark; each pass brings the driver one number per piece and language.
    """
    languages = sorted(r.lang for r in counted.select("lang").distinct().collect())
    pieces = Pieces(read_pieces(vocabulary))
    odds = np.full((pieces.size, max(len(languages), 1)), 1 / pieces.size)
    per_word = counted.groupBy("word").agg(F.array(*[
        F.coalesce(F.sum(F.when(F.col("lang") == x, F.col("n"))), F.lit(0)).cast("double") for x in languages]).alias("n"))

    for _ in range(passes if languages else 0):
        def expect(batches: Iterator[pa.RecordBatch], odds=odds) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(odds)
            for batch in batches:
                if batch.num_rows:
                    counts = batch["n"].flatten().to_numpy().reshape(batch.num_rows, -1)
                    total += expected_counts(pieces, odds, batch["word"].to_pylist(), counts)
            piece, language = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(language), pa.array(total[piece, language])],
                                             ["piece", "language", "n"])

        found = (per_word.mapInArrow(expect, "piece long, language long, n double")
                 .groupBy("piece", "language").agg(F.sum("n").alias("n")).toPandas())
        counts = np.full(odds.shape, 0.01)
        counts[found["piece"], found["language"]] += found["n"]
        odds = np.maximum(counts / counts.sum(axis=0), RAREST)
    return LanguageModel(languages, pieces, odds)


def surprise_limits(counted: DataFrame, model: LanguageModel) -> dict[str, float]:
    """The highest surprise per letter at which a text still counts as written in each language of the model.

    It lies halfway between the mean surprise of texts labelled with the language and that of the nearest
    foreign texts: those of another language under this one's model, or, so that a single language has a
    limit too, its own texts under a model in which all pieces are equally likely. ``counted`` has the
    words of the labelled texts (see labelled_words).
    """
    even = np.full((model.pieces.size, 1), 1 / model.pieces.size)
    judges = LanguageModel([*model.languages, ""], model.pieces, np.hstack([model.odds, even]))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            if batch.num_rows:
                words, times = batch["word"].to_pylist(), batch["n"].to_numpy()
                sums = times[:, None] * np.column_stack([-judges.word_scores(words), [len(w) for w in words]])
                langs = np.array(batch["lang"].to_pylist(), object)
                for lang in set(langs):
                    total[lang] = total.get(lang, 0) + sums[langs == lang].sum(axis=0)
        rows = [(lang, at, float(x)) for lang, sums in total.items() for at, x in enumerate(sums)]
        yield pa.RecordBatch.from_pylist([dict(zip(("lang", "judge", "x"), r)) for r in rows],
                                         pa.schema([("lang", pa.string()), ("judge", pa.int32()), ("x", pa.float64())]))

    found = (counted.mapInArrow(judge, "lang string, judge int, x double")
             .groupBy("lang", "judge").agg(F.sum("x").alias("x")).collect())
    sums = {(r.lang, r.judge): r.x for r in found}
    letters = len(model.languages) + 1
    mean = lambda lang, judge: sums[lang, judge] / sums[lang, letters]
    known = [x for x in model.languages if (x, letters) in sums]
    return {lang: (mean(lang, at) + min([mean(lang, letters - 1), *[mean(x, at) for x in known if x != lang]])) / 2
            for at, lang in enumerate(model.languages) if lang in known}


def identify(docs: DataFrame, model: LanguageModel, text: str = "text"):
    """A column with the predicted language of ``text``, its posterior probability and its surprise, as a struct.

    Every word of the text counts, and languages are equally likely beforehand. The score compares the
    model's languages only; ``surprise``, the negative log-likelihood per letter in the predicted one, tells
    whether the text is in any of them (see surprise_limits). A text that is null or has no letter, and any
    text under a model without languages, is UNDETERMINED with score 0 and no surprise.
    Equal scores go to the language first in the alphabet.
    """
    result = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
                           T.StructField("surprise", T.DoubleType())])
    broadcast = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = broadcast.value
        scores = WordIndex(model.word_scores)
        for texts in batches:
            names, odds, surprise = [], [], []
            for run in text_runs(texts):
                words = [words_of(t) if model.languages else [] for t in run]
                flat = scores([w for ws in words for w in ws]) if any(words) else None
                end = 0
                for ws in words:
                    if not ws:
                        names.append(UNDETERMINED)
                        odds.append(0.0)
                        surprise.append(None)
                        continue
                    total = flat[end:end + len(ws)].sum(axis=0)
                    end += len(ws)
                    best = int(total.argmax())
                    names.append(model.languages[best])
                    odds.append(float(1 / np.exp(total - total[best]).sum()))
                    surprise.append(float(-total[best] / sum(map(len, ws))))
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(odds, pa.float64()),
                                              pa.array(surprise, pa.float64())], result.names)

    return F.arrow_udf(predict, result)(docs[text])
