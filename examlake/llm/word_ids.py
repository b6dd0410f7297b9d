"""Token ids of words, kept between batches in flat arrays.

A tokenizer whose tokens never cross a word's edge needs to see each word once.
``WordIds`` gives every word a number; the number leads to the word's ids in one
flat array, so a text's ids are gathered without a Python list per word.  What is
kept is bounded by characters and ids: beyond the bound it starts afresh.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain, repeat

import numpy as np

KEPT = 12_000_000                # characters and ids of the words that are remembered


def gather(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The slices of ``flat`` that begin at ``starts``, one after the other."""
    before = np.cumsum(sizes) - sizes
    return flat[np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))]


class WordIds:
    """``encode`` turns distinct words into (all their ids, ids per word)."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], kept: int = KEPT):
        self.encode, self.kept = encode, kept
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.ids, self.starts, self.sizes = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)
        self.held = 0

    def numbers_of(self, words: list[str]) -> np.ndarray:
        """The number of each word, valid until the next call."""
        if self.held > self.kept:
            self.forget()
        numbers = np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int64, len(words))
        unknown = np.flatnonzero(numbers < 0)
        if len(unknown):
            unseen = [words[i] for i in unknown.tolist()]
            new = list(dict.fromkeys(unseen))
            ids, sizes = self.encode(new)
            self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new))))
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
            self.ids, self.sizes = np.concatenate([self.ids, ids.astype(np.int32)]), np.concatenate([self.sizes, sizes])
            self.held += sum(map(len, new)) + len(ids)
            numbers[unknown] = np.fromiter(map(self.numbers.__getitem__, unseen), np.int64, len(unseen))
        return numbers

    def ids_of(self, numbers: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts and the ids per text, given the numbers of all words and the words per text."""
        sizes = self.sizes[numbers]
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts)])]
        return gather(self.ids, self.starts[numbers], sizes), np.diff(ends)

    def of(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each given as its words, and the ids per text."""
        return self.ids_of(self.numbers_of(list(chain.from_iterable(texts))), np.fromiter(map(len, texts), np.int64, len(texts)))
