"""Byte-level BPE encoding by speculation, and decoding.

A vocabulary is a ``tokenizers`` JSON file of a byte-level BPE model. The ids
equal those of that library. For every new word

1. the longest vocabulary entry is taken again and again from the left,
2. all adjacent pairs of these proposals are checked together: a pair is
   compatible if merging its joined bytes by the rules ends in the same two
   tokens, and a sequence of compatible tokens is the exact encoding,
3. only words with an incompatible pair are merged step by step.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from loglark.llm.tokens import TokenTable
from loglark.llm.words import give_back, slices

NEVER = np.iinfo(np.int64).max
NO_RULE = (NEVER, -1)
SHORT = 40  # bytes

# White space as Unicode defines it; Python's own class has four more control characters.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# White space always begins a new token, so a text may be cut before each run of it.
CHUNK = regex.compile(rf"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
# The published split pattern of this tokenizer family.
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)


def encoded(texts: Column, vocabulary: str, spark: SparkSession) -> Column:
    """The token ids (``array<int>``) of a text column; NULL counts as empty.

    ``vocabulary`` is the path of the JSON file on the machine that runs this
    program; its text is sent to the executors.
    """
    shared = _shared(spark, vocabulary)

    @F.arrow_udf("array<int>")
    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = _coder(shared.value)
        for column in columns:
            yield _per_slice(column, coder.encode)
        coder.words.forget()
        coder.table.forget()
        give_back()

    # Else Spark may encode once for each use of the column.
    return encode.asNondeterministic()(texts.cast("string"))


def decoded(ids: Column, vocabulary: str, spark: SparkSession) -> Column:
    """The text of a column of token ids; ids outside the vocabulary give nothing, NULL gives an empty text."""
    shared = _shared(spark, vocabulary)

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        return _coder(shared.value).decode(column)

    return decode(ids.cast("array<int>"))


def _shared(spark: SparkSession, path: str):
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def _per_slice(column: pa.Array, work: Callable[[list[str]], pa.Array]) -> pa.Array:
    batch = pa.record_batch({"text": column})
    parts = [work([x or "" for x in part.column(0).to_pylist()]) for part in slices(batch, "text", 1 << 20)]
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))


@lru_cache(maxsize=2)
def _coder(vocabulary: str) -> BytePairCoder:
    return BytePairCoder(json.loads(vocabulary))


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file.

    Printable Latin-1 letters stand for themselves; the other bytes follow from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [x for x in range(256) if x not in plain]
    return {chr(x): x for x in plain} | {chr(0x100 + k): x for k, x in enumerate(others)}


class BytePairCoder:
    def __init__(self, spec: dict):
        letters, model = byte_letters(), spec["model"]
        as_bytes = lambda token: bytes(letters[c] for c in token)
        self.special = {x["content"]: x["id"] for x in spec.get("added_tokens", [])}
        self.ids = {as_bytes(token): k for token, k in model["vocab"].items() if token not in self.special}
        self.single = [self.ids[bytes([x])] for x in range(256)]
        self.longest = max(map(len, self.ids))
        self.size = 1 + max([*self.ids.values(), *self.special.values()])

        parts = [x.split(" ") if isinstance(x, str) else x for x in model["merges"]]
        rules = [(as_bytes(a), as_bytes(b)) for a, b in parts]
        self.merges = {}
        self.left, self.right, self.made = (np.full(self.size, -1, dtype=np.int64) for _ in range(3))
        for rank, (a, b) in enumerate(rules):
            x, y, z = self.ids[a], self.ids[b], self.ids[a + b]
            self.merges.setdefault((x, y), (rank, z))
            if self.made[z] < 0:
                self.left[z], self.right[z], self.made[z] = x, y, rank
        keys = np.array([x * self.size + y for x, y in self.merges])
        order = np.argsort(keys)
        self.pairs = keys[order]
        self.ranks = np.array([rank for rank, _ in self.merges.values()])[order]
        self.last, self.first = self._edge(self.right), self._edge(self.left)
        # An entry that the rules never reach is no use as a proposal.
        self.proposals = {x: k for x, k in self.ids.items() if self.merged(x) == [k]}

        texts = {k: x for x, k in self.ids.items()} | {k: x.encode() for x, k in self.special.items()}
        pieces = [texts.get(k, b"") for k in range(self.size)]
        self.bytes = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        self.byte_ends = np.concatenate(([0], np.cumsum([len(x) for x in pieces])))

        special = "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
        self.split_special = regex.compile(f"({special})") if special else None
        self.pattern = regex.compile(PATTERN)
        self.words = TokenTable(self.propose)
        self.table = TokenTable(self._chunks)

    def _edge(self, child: np.ndarray) -> np.ndarray:
        """Per token the chain of its outermost parts on one side, from the token itself down to a byte."""
        chain = [np.arange(self.size)]
        while (chain[-1] >= 0).any():
            chain.append(np.where(chain[-1] >= 0, child[chain[-1]], -1))
        return np.stack(chain, axis=1)

    def encode(self, texts: list[str]) -> pa.Array:
        ids, bounds = self.table.lookup([CHUNK.findall(x) for x in texts])
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))

    def _chunks(self, chunks: list[str]) -> list[list[int]]:
        """Ids of stretches of text that begin with white space or at the start of a text."""
        split = [self._split(x) for x in chunks]
        ids, bounds = self.words.lookup(split)
        ids = ids.tolist()
        return [ids[a:b] for a, b in zip(bounds.tolist(), bounds[1:].tolist())]

    def _split(self, chunk: str) -> list[str]:
        if not self.split_special or not any(x in chunk for x in self.special):
            return self.pattern.findall(chunk)
        parts = self.split_special.split(chunk)
        return [w for x in parts for w in ([x] if x in self.special else self.pattern.findall(x))]

    def propose(self, words: list[str]) -> list[list[int]]:
        """Longest matches from the left; words whose proposals do not hold are merged exactly."""
        found, failed = [], []
        for word in words:
            if word in self.special:
                found.append([self.special[word]])
                continue
            data, ids, start = word.encode("utf-8", "replace"), [], 0
            while start < len(data):
                end = min(len(data), start + self.longest)
                while end > start + 1 and data[start:end] not in self.proposals:
                    end -= 1
                ids.append(self.ids[data[start:end]])
                start = end
            found.append(ids)
        sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        ids = np.fromiter((x for ids in found for x in ids), dtype=np.int64, count=int(sizes.sum()))
        word_of = np.repeat(np.arange(len(found)), sizes)
        inside = np.flatnonzero(word_of[1:] == word_of[:-1])
        keys, codes = np.unique(ids[inside] * self.size + ids[inside + 1], return_inverse=True)
        holds = self.compatible(keys // self.size, keys % self.size)
        failed = np.unique(word_of[inside[~holds[codes]]])
        for k in failed.tolist():
            found[k] = self.merged(words[k].encode("utf-8", "replace"))
        return found

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging the bytes of ``a`` and ``b`` in one go ends in just these two tokens.

        The part of ``a`` that touches ``b`` grows as the rules apply, and so
        does the part of ``b`` that touches ``a``. The pair breaks if at some
        time a rule joins the two touching parts before either grows further.
        """
        holds = np.ones(len(a), dtype=bool)
        i, j = (self.last[a] >= 0).sum(1) - 1, (self.first[b] >= 0).sum(1) - 1
        open_ = np.arange(len(a))
        while len(open_):
            x, y, p, q = a[open_], b[open_], i[open_], j[open_]
            grows_a = np.where(p > 0, self.made[self.last[x, p - 1]], NEVER)
            grows_b = np.where(q > 0, self.made[self.first[y, q - 1]], NEVER)
            joins = self._rank(self.last[x, p], self.first[y, q])
            broken = (joins < grows_a) & (joins <= grows_b)
            holds[open_[broken]] = False
            a_first = grows_a <= grows_b
            i[open_] -= a_first & (p > 0)
            j[open_] -= ~a_first
            open_ = open_[~broken & ((p > 0) | (q > 0))]
        return holds

    def _rank(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        keys = x * self.size + y
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.ranks[at], NEVER)

    def merged(self, data: bytes) -> list[int]:
        """Exact encoding of one word: the first rule that applies anywhere goes first, from the left."""
        ids = [self.single[x] for x in data]
        if len(ids) <= SHORT:
            return self._merged_short(ids)
        after = list(range(1, len(ids) + 1))
        before = list(range(-1, len(ids) - 1))
        queue = [(*self.merges[pair], k, pair) for k, pair in enumerate(zip(ids, ids[1:])) if pair in self.merges]
        queue = [(rank, k, new, pair) for rank, new, k, pair in queue]
        heapq.heapify(queue)
        while queue:
            _, k, new, pair = heapq.heappop(queue)
            n = after[k]
            if n >= len(ids) or (ids[k], ids[n]) != pair:
                continue
            ids[k], ids[n] = new, -1
            after[k] = after[n]
            if after[k] < len(ids):
                before[after[k]] = k
            for at in (before[k], k):
                if at >= 0 and after[at] < len(ids):
                    pair = (ids[at], ids[after[at]])
                    if pair in self.merges:
                        rank, new = self.merges[pair]
                        heapq.heappush(queue, (rank, at, new, pair))
        return [x for x in ids if x >= 0]

    def _merged_short(self, ids: list[int]) -> list[int]:
        """The same for a short word, where looking at all pairs again is quicker than a queue."""
        rule = self.merges.get
        rules = [rule(pair, NO_RULE) for pair in zip(ids, ids[1:])]
        while rules and (first := min(rules)) is not NO_RULE:
            k = rules.index(first)
            ids[k : k + 2] = [first[1]]
            del rules[k]
            if k < len(rules):
                rules[k] = rule((ids[k], ids[k + 1]), NO_RULE)
            if k:
                rules[k - 1] = rule((ids[k - 1], ids[k]), NO_RULE)
        return ids

    def decode(self, column: pa.Array) -> pa.Array:
        column = column.fill_null([]) if column.null_count else column
        ids = column.flatten().fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        sizes = np.asarray(pc.list_value_length(column))
        ids = np.where((ids >= 0) & (ids < self.size), ids, self.size)
        ends = np.append(self.byte_ends, self.byte_ends[-1])
        texts, at = [], 0
        for size in sizes.tolist():
            own = ids[at : at + size]
            lengths = ends[own + 1] - ends[own]
            before = np.cumsum(lengths) - lengths
            places = np.repeat(ends[own] - before, lengths) + np.arange(int(lengths.sum()))
            texts.append(self.bytes[places].tobytes().decode("utf-8", "replace"))
            at += size
        return pa.array(texts, pa.string())
