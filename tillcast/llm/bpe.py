"""Byte-level BPE encoding and decoding of whole texts with a public tokenizer's vocabulary.

A word's merges are found with a segment tree over its adjacent pairs. Each leaf holds the rank of the
pair that starts there, each inner node the least of its two children, so the root names the leftmost
pair of lowest rank. A merge changes two leaves and removes one, and only their paths to the root are
computed again. NumPy runs one tree per distinct word, for many words in step; a very long word has a
plain tree of its own.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.llm.words import text_runs

#: How the vocabulary splits a text into words before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters outside these ranges may be letters in one Unicode version and unassigned in another.
UNSETTLED = re.compile("[^\0-ԯḀ-⁯₠-₿←-⋿　-ヿ一-龥가-힣]")
NONE = np.iinfo(np.int64).max
#: Longer words, in bytes, are merged one by one.
LONG = 1024


def byte_letters() -> list[str]:
    """The letter that stands for each byte in vocabulary files: itself if printable, else the next from U+0100."""
    plain = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class BytePairs:
    """A vocabulary with its merges, read from the text of a tokenizers JSON file.

    It remembers encoded words of about ``known_bytes``, then starts afresh.
    """

    known_bytes = 60_000_000

    def __init__(self, source: str):
        spec = json.loads(source)
        vocabulary, letters = spec["model"]["vocab"], byte_letters()
        if spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError("only byte-level vocabularies without normaliser and prefix space are supported")
        self.source, self.library, self.known, self.held, self.pairs = source, None, {}, 0, None
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.byte_ids = np.array([vocabulary[c] for c in letters], np.int32)
        self.size = max([*vocabulary.values(), *self.special.values()]) + 1
        value = {c: b for b, c in enumerate(letters)}
        self.tokens = [b""] * self.size
        for token, number in vocabulary.items():
            self.tokens[number] = bytes(value[c] for c in token)
        for token, number in self.special.items():
            self.tokens[number] = token.encode()
        pairs = [tuple(m.split(" ") if isinstance(m, str) else m) for m in spec["model"]["merges"]]
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in pairs], np.int64)
        self.ranks = np.argsort(keys, kind="stable")
        self.keys = keys[self.ranks]
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int32)
        self.words = regex.compile(PATTERN)
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def __getstate__(self):
        return {"source": self.source}

    def __setstate__(self, state):
        self.__init__(state["source"])

    def split(self, text: str) -> list[str]:
        """The words of a text without special tokens."""
        if not UNSETTLED.search(text):
            return self.words.findall(text)
        if self.library is None:  # its own character tables decide for rare scripts
            from tokenizers import Tokenizer
            self.library = Tokenizer.from_str(self.source).pre_tokenizer
        return [text[a:b] for _, (a, b) in self.library.pre_tokenize_str(text)]

    def _leaves(self, symbols, after, row, at):
        """Tree values of the pairs that start at ``at``: the rank, then the position; NONE if they never merge."""
        key = symbols[row, at].astype(np.int64) * self.size + symbols[row, after[row, at]]
        slot = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[slot] == key, self.ranks[slot] * after.shape[1] + at, NONE)

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply all merges to rows of token ids; ``symbols`` has a power of two columns plus one.

        Columns from a row's length on hold the end mark, which no pair includes. Returns the array
        with -1 where nothing is left.
        """
        rows, width = len(symbols), symbols.shape[1] - 1
        end = -self.size * self.size  # makes the key of any pair with it negative
        symbols = symbols.astype(np.int64)
        places = np.arange(width + 1)
        symbols[places >= lengths[:, None]] = end
        after = np.broadcast_to(places + 1, symbols.shape).copy()
        after[places + 1 >= lengths[:, None]] = width
        before = np.broadcast_to(places - 1, symbols.shape).copy()
        tree = np.full((rows, 2 * width), NONE)
        row, at = np.nonzero(places[:-1] + 1 < lengths[:, None])
        tree[row, width + at] = self._leaves(symbols, after, row, at)
        level = width
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2
        row = np.arange(rows)
        while True:
            root = tree[row, 1]
            row, root = row[root != NONE], root[root != NONE]
            if not len(row):
                break
            at = root % (width + 1)
            gone = after[row, at]
            new = after[row, gone]
            symbols[row, at], symbols[row, gone] = self.merged[root // (width + 1)], end
            after[row, at], before[row, new] = new, at
            left = np.where(before[row, at] < 0, at, before[row, at])
            changed = np.stack([gone, left, at])
            tree[row, width + gone] = NONE
            tree[row, width + left] = self._leaves(symbols, after, row, left)
            tree[row, width + at] = self._leaves(symbols, after, row, at)
            node = (changed + width) // 2
            while node[0, 0]:
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])
                node //= 2
        return np.where(symbols == end, -1, symbols)[:, :width]

    def merge_long(self, data: bytes) -> list[int]:
        """The same merges for one word, in time that grows with its length times the tree's height."""
        if self.pairs is None:
            self.pairs = dict(zip(self.keys.tolist(), self.ranks.tolist()))
        pairs, merged, size, end = self.pairs, self.merged.tolist(), self.size, len(data)
        width = 1 << (end - 1).bit_length()
        symbols = [*self.byte_ids[np.frombuffer(data, np.uint8)].tolist(), -size * size]  # no pair includes the end
        after, before = list(range(1, end + 2)), list(range(-1, end))

        def leaf(at: int) -> int:
            rank = pairs.get(symbols[at] * size + symbols[after[at]])
            return NONE if rank is None else rank * width + at

        tree = [NONE] * width + list(map(leaf, range(end))) + [NONE] * (width - end)
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] != NONE:
            rank, at = divmod(tree[1], width)
            gone = after[at]
            new = after[gone]
            symbols[at], after[at], before[new] = merged[rank], new, at
            for changed, value in ((gone, NONE), (at, leaf(at)), (before[at], None)):
                if changed < 0:
                    continue
                node = width + changed
                tree[node] = leaf(changed) if value is None else value
                while node > 1:
                    node >>= 1
                    low = min(tree[2 * node], tree[2 * node + 1])
                    if tree[node] == low:
                        break
                    tree[node] = low
        ids, at = [], 0
        while at < end:
            ids.append(symbols[at])
            at = after[at]
        return ids

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Token ids of each distinct word, as the bytes of 32-bit integers."""
        found, classes = {}, {}
        for word in words:
            data = word.encode()
            if len(data) > LONG:
                found[word] = np.array(self.merge_long(data), "<i4").tobytes()
                continue
            classes.setdefault(max(len(data) - 1, 1).bit_length(), []).append((word, data))
        for power, group in classes.items():
            step = (1 << 18) >> power
            for start in range(0, len(group), step):
                part = group[start:start + step]
                lengths = np.array([len(data) for _, data in part])
                symbols = np.zeros((len(part), (1 << power) + 1), np.int32)
                symbols[np.arange(symbols.shape[1]) < lengths[:, None]] = self.byte_ids[
                    np.frombuffer(b"".join(data for _, data in part), np.uint8)]
                merged = self.merge(symbols, lengths)
                ids = merged[merged >= 0].astype("<i4").tobytes()
                ends = (4 * np.cumsum((merged >= 0).sum(axis=1))).tolist()
                found.update((word, ids[a:b]) for (word, _), a, b in zip(part, [0, *ends], ends))
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as the bytes of 32-bit integers."""
        if self.held > self.known_bytes:
            self.known, self.held = {}, 0
        known, split = self.known, []
        for text in texts:
            parts = self.specials.split(text) if self.specials else [text]
            split.append([word for i, part in enumerate(parts) if part
                          for word in ([(self.special[part],)] if i % 2 else self.split(part))])
        new = {w for words in split for w in words}.difference(known)
        known.update((w, np.array(w, "<i4").tobytes()) for w in new if isinstance(w, tuple))
        known.update(self.encode_words([w for w in new if isinstance(w, str)]))
        self.held += sum(200 + 4 * len(w) for w in new)
        return [b"".join(map(known.__getitem__, words)) for words in split]


def read_vocabulary(path: str) -> BytePairs:
    with open(path, encoding="utf-8") as file:
        return BytePairs(file.read())


def encoded(spark: SparkSession, text: Column, vocabulary: BytePairs) -> Column:
    """A column with the token ids of ``text``, an array of ints.

    Whole texts are encoded. Strings of special tokens become those tokens; none is added. Null and
    empty texts give an empty array.
    """
    shared = spark.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            ids = []
            for run in text_runs(texts):
                ids += shared.value.encode(run)
            ends = np.cumsum([0, *(len(x) // 4 for x in ids)])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))

    return F.arrow_udf(run, T.ArrayType(T.IntegerType()))(text)


def decoded(spark: SparkSession, ids: Column, vocabulary: BytePairs) -> Column:
    """A column with the text of an array of token ids, special tokens included.

    Bytes that are not UTF-8 become U+FFFD; null arrays give null, empty ones an empty text, and ids
    outside the vocabulary nothing.
    """
    shared = spark.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = shared.value.tokens
        for arrays in batches:
            yield pa.array((None if not a.is_valid else b"".join(
                [tokens[i] for i in a.values.to_numpy(zero_copy_only=False).tolist() if i is not None and 0 <= i < len(tokens)]
            ).decode("utf-8", "replace") for a in arrays), pa.string())

    return F.arrow_udf(run, T.StringType())(ids)
