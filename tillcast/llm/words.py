"""Texts and distinct words in batches of bounded size, for kernels that work on many words at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def text_runs(texts: pa.Array, letters: int = 1 << 19) -> Iterator[list[str]]:
    """The texts in order, in lists of about ``letters`` letters; a longer text stands alone, a null one is empty."""
    run, held = [], 0
    for text in texts:
        run.append(text.as_py() or "")
        held += len(run[-1])
        if held >= letters:
            yield run
            run, held = [], 0
    if run:
        yield run


class WordIndex:
    """Numbers words in order of first sight and keeps one row of values per word.

    ``compute`` maps a list of new words to an array with one row each. Memory stays bounded: once
    the words held take about ``limit`` bytes, the next call starts afresh, which costs time but changes no result.
    """

    def __init__(self, compute, limit: int = 60_000_000):
        self.compute, self.limit, self.held = compute, limit, 0
        self.rows: dict[str, int] = {}
        self.values = None

    def __call__(self, words: list[str]) -> np.ndarray:
        """The value rows of ``words``, repeats included."""
        if self.held > self.limit:
            self.rows, self.values, self.held = {}, None, 0
        new = [w for w in dict.fromkeys(words) if w not in self.rows]
        if new:
            start = len(self.rows)
            self.rows.update(zip(new, range(start, start + len(new))))
            self.held += sum(map(len, new)) + 200 * len(new)
            found = self.compute(new)
            if self.values is None or start + len(new) > len(self.values):
                grown = np.empty((2 * (start + len(new)), *found.shape[1:]), found.dtype)
                if start:
                    grown[:start] = self.values[:start]
                self.values = grown
            self.values[start:start + len(new)] = found
        return self.values[np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))]
