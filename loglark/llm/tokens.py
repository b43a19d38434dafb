"""Token ids of many texts at once, with every distinct word encoded only once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np

WORDS_KEPT = 250_000  # per Python worker, about 60 MB


class _Codes(dict):
    """Numbers words in the order in which they are first asked for; ``new`` lists those not encoded yet."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        code = self[word] = len(self)
        self.new.append(word)
        return code


class TokenTable:
    """Looks up the token ids of words and has only new words encoded.

    ``encode`` turns a list of words into one id list each. When the table
    holds half of ``most`` words a new one is begun. Words of the older one are
    copied when they come again, and the rest is forgotten when the new one is
    full, so the size does not follow the input and common words stay.
    """

    def __init__(self, encode: Callable[[list[str]], Sequence[Sequence[int]]], most: int = WORDS_KEPT):
        self.encode, self.most = encode, most
        self.forget()

    def forget(self) -> None:
        self._begin()
        self._begin()

    def _begin(self) -> None:
        self.older = (self.codes, self.ends, self.ids) if hasattr(self, "codes") else None
        self.codes = _Codes()
        self.ends = np.zeros(1, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.int32)

    def lookup(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each given as its words, in a row, and the place where each text begins."""
        if len(self.codes) > self.most // 2:
            self._begin()
        counts = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        codes = np.fromiter(map(self.codes.__getitem__, chain.from_iterable(texts)), np.int64, int(counts.sum()))
        if self.codes.new:
            self._add(self.codes.new)
            self.codes.new = []
        starts = self.ends[codes]
        sizes = self.ends[codes + 1] - starts
        before = np.concatenate(([0], np.cumsum(sizes)))
        ids = self.ids[np.repeat(starts - before[:-1], sizes) + np.arange(before[-1])]
        return ids, before[np.concatenate(([0], np.cumsum(counts)))]

    def _add(self, words: list[str]) -> None:
        codes, ends, ids = self.older
        known = [codes.get(x) for x in words]
        new = iter(self.encode([x for x, k in zip(words, known) if k is None]))
        found = [next(new) if k is None else ids[ends[k] : ends[k + 1]].tolist() for k in known]
        sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(sizes)))
        self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(found), np.int32, int(sizes.sum()))))
