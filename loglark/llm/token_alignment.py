"""Which tokens of two tokenizers cover the same stretches of a text.

Tokenizer A is a byte-level BPE file of the ``tokenizers`` library, tokenizer B
a ``sentencepiece`` model that puts a blank before each text. Both see the text
after one blank. Wherever a token of A and one of B end at the same byte, a
group ends; it holds the tokens since the group before.

The places are found by a galloping intersection of the two lists of ends:
each end in the shorter list starts from its proportional place in the longer
one, doubles its step until the end is passed, and then searches in between.
The ranks of common ends in both lists cut the tokens into groups.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loglark.llm.byte_pairs import byte_letters
from loglark.llm.words import give_back, slices

ALIGNMENT = "struct<n_a: long, n_b: long, groups: string, links: array<struct<a: int, b: int>>>"
STRETCHES_KEPT = 100_000  # per Python worker
LETTERS_KEPT = 5_000_000  # in these stretches
ENCODED_AT_ONCE = 10_000  # stretches; the library takes about 1 KB for each

# Neither tokenizer has a token that goes on over a blank after another letter,
# so a text may be cut there, and equal stretches are aligned only once.
STRETCH = re.compile(r" \s*\S*(?:[^\S ]\s*\S*)*")


def aligned(texts: Column, vocabulary_a: str, model_b: str, spark: SparkSession) -> Column:
    """The alignment of a text column as a struct.

    ``n_a`` and ``n_b`` count the tokens. ``groups`` lists the ids of each
    group, as in ``1,2|3;4|5,6``: commas between ids, ``|`` between A and B,
    ``;`` between groups (see ``id_lists``). ``links`` has the pairs of tokens
    that end together, the last two of each group.

    A text that is NULL or empty, or whose tokens of B do not spell it (as when
    it holds U+2581, which B uses for a blank), has no tokens. Strings of
    special tokens count as plain text. The paths are those of files on the
    machine that runs this program; their contents are sent to the executors.
    """
    with open(vocabulary_a, encoding="utf-8") as a, open(model_b, "rb") as b:
        shared = spark.sparkContext.broadcast((a.read(), b.read()))

    @F.arrow_udf(ALIGNMENT)
    def align(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = _aligner(*shared.value)
        for column in columns:
            parts = slices(pa.record_batch({"text": column}), "text", 1 << 19)
            yield pa.concat_arrays([aligner.align(x.column(0).to_pylist()) for x in parts] or [_NOTHING])
        aligner.forget()
        give_back()

    return align.asNondeterministic()(texts.cast("string"))


def id_lists(groups: Column) -> Column:
    """The text form of groups as an array of structs with the id lists ``a`` and ``b``."""
    ids = lambda x, k: F.split(F.split(x, "[|]")[k], ",").cast("array<int>")
    found = F.transform(F.split(groups, ";"), lambda x: F.struct(ids(x, 0).alias("a"), ids(x, 1).alias("b")))
    return F.when(groups != "", found).otherwise(F.array().cast("array<struct<a: array<int>, b: array<int>>>"))


def link_counts(found: DataFrame, column: str = "links") -> DataFrame:
    """How often each pair of ids ends together in all rows: ``a``, ``b``, ``count``, and whether it is ``best`` for ``b``.

    Of two tokens that end together, the bytes of the shorter one end those of
    the longer one. That leaves fewer pairs than both vocabularies have bytes,
    some hundred thousand, however large the corpus is.
    """
    counts = found.select(F.explode(column).alias("x")).groupBy("x.a", "x.b").agg(F.count("*").alias("count"))
    highest = F.max("count").over(Window.partitionBy("b"))
    return counts.withColumn("best", F.col("count") == highest)


def scored(pairs: Column, counts: DataFrame) -> Column:
    """For a column of links their number ``n_best`` that are best for their ``b``, and the sum ``count_sum`` of their counts."""
    table = counts.select("a", "b", "count", "best").toArrow()  # bounded by the vocabularies, see link_counts
    keys = _keys(table["a"].to_numpy(), table["b"].to_numpy())
    order = np.argsort(keys)
    sizes, best = table["count"].to_numpy()[order], table["best"].to_numpy()[order]
    shared = counts.sparkSession.sparkContext.broadcast((keys[order], sizes, best))

    @F.arrow_udf("struct<n_best: long, count_sum: long>")
    def score(column: pa.Array) -> pa.Array:
        keys, sizes, best = shared.value
        flat = column.flatten()
        at = np.searchsorted(keys, _keys(*(flat.field(k).to_numpy(zero_copy_only=False) for k in (0, 1))))
        bounds = np.concatenate(([0], np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))))
        total = lambda x: pa.array(np.diff(np.concatenate(([0], np.cumsum(x[at], dtype=np.int64)))[bounds]))
        return pa.StructArray.from_arrays([total(best), total(sizes)], ["n_best", "count_sum"])

    return score.asNondeterministic()(pairs)


def _keys(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a.astype(np.int64) << 32 | b.astype(np.int64)


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in two ascending lists at which they hold the same value."""
    if len(a) > len(b):
        return common_ends(b, a)[::-1]
    if not len(a):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    low, high = _gallop(a, b)
    while len(open_ := np.flatnonzero(high - low > 1)):
        middle = (low[open_] + high[open_]) // 2
        before = b[middle] < a[open_]
        low[open_[before]], high[open_[~before]] = middle[before], middle[~before]
    found = np.flatnonzero(b[np.minimum(high, len(b) - 1)] == a)
    return found, np.minimum(high, len(b) - 1)[found]


def _gallop(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value of ``a`` a place in ``b`` that lies before it, or -1, and one that does not, or the length of ``b``."""
    start = np.arange(len(a)) * len(b) // len(a)
    right = b[start] < a
    low, high = np.where(right, start, -1), np.where(right, len(b), start)
    step, open_ = 1, np.arange(len(a))
    while len(open_):
        place = start[open_] + np.where(right[open_], step, -step)
        inside = (place >= 0) & (place < len(b))
        open_, place = open_[inside], place[inside]
        before = b[place] < a[open_]
        low[open_[before]], high[open_[~before]] = place[before], place[~before]
        open_ = open_[before == right[open_]]  # the others have passed their value
        step *= 2
    return low, high


class Lists:
    """Lists of numbers in a row, to be picked by their place."""

    def __init__(self):
        self.ends, self.values = np.zeros(1, np.int64), np.zeros(0, np.int32)

    def add(self, values: np.ndarray, sizes: np.ndarray) -> None:
        self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(sizes)))
        self.values = np.concatenate((self.values, values.astype(np.int32)))

    def take(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of the chosen lists in a row, and how many each has."""
        starts = self.ends[places]
        sizes = self.ends[places + 1] - starts
        before = np.cumsum(sizes) - sizes
        return self.values[np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))], sizes


_LINK = pa.struct([("a", pa.int32()), ("b", pa.int32())])
_TYPE = pa.struct([("n_a", pa.int64()), ("n_b", pa.int64()), ("groups", pa.string()), ("links", pa.list_(_LINK))])
_NOTHING = pa.array([], _TYPE)


@lru_cache(maxsize=2)
def _aligner(vocabulary: str, model: bytes) -> Aligner:
    return Aligner(vocabulary, model)


class Aligner:
    """Aligns texts by their stretches, of which it remembers a bounded number."""

    def __init__(self, vocabulary: str, model: bytes):
        # Spark already runs a task on each core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.a = Tokenizer.from_str(vocabulary)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        letters = byte_letters()
        entries = self.a.get_vocab(with_added_tokens=True)
        self.a_sizes = np.zeros(1 + max(entries.values()), np.int64)
        for token, k in entries.items():
            self.a_sizes[k] = sum(x in letters for x in token)
        pieces = [self._piece(k) for k in range(self.b.get_piece_size())]
        self.b_sizes = np.array([len(x) for x in pieces])
        self.b_starts = np.cumsum(self.b_sizes) - self.b_sizes
        self.b_bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self.blank = self.b.piece_to_id("▁")
        self.forget()

    def _piece(self, k: int) -> bytes:
        piece = self.b.id_to_piece(k)
        return bytes([int(piece[3:-1], 16)]) if self.b.is_byte(k) else piece.replace("▁", " ").encode()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.letters = 0
        # Of each stretch: its groups as text, their links, its numbers of tokens, and whether B spells it.
        self.written: list[str] = []
        self.links = Lists(), Lists()
        self.counts = np.zeros((2, 0), np.int64)
        self.spelt = np.zeros(0, bool)

    def align(self, texts: list[str | None]) -> pa.Array:
        """The alignment of each text, as an array of ``ALIGNMENT``."""
        if len(self.places) > STRETCHES_KEPT or self.letters > LETTERS_KEPT:
            self.forget()
        cut = [STRETCH.findall(" " + x) if x else [] for x in texts]
        new = list({x: None for x in chain.from_iterable(cut) if x not in self.places})
        new.sort(key=lambda x: x[-1].isspace())  # such a stretch ends a text, the others can be encoded in a row
        self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
        for start in range(0, len(new), ENCODED_AT_ONCE):
            self._add(new[start : start + ENCODED_AT_ONCE])
        bounds = np.cumsum([0, *map(len, cut)])
        places = np.fromiter(map(self.places.__getitem__, chain.from_iterable(cut)), np.int64, int(bounds[-1]))
        total = lambda x: np.diff(np.concatenate(([0], np.cumsum(x)))[bounds])
        for k in np.flatnonzero(total(~self.spelt[places])).tolist():
            cut[k] = []
        keep = np.repeat([bool(x) for x in cut], np.diff(bounds))
        places, bounds = places[keep], np.cumsum([0, *map(len, cut)])
        listed = places.tolist()
        groups = [";".join(map(self.written.__getitem__, listed[a:b])) for a, b in zip(bounds.tolist(), bounds[1:].tolist())]
        (a, sizes), (b, _) = (x.take(places) for x in self.links)
        ends = np.concatenate(([0], np.cumsum(total(sizes))))
        links = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([pa.array(a), pa.array(b)], fields=list(_LINK)))
        counts = [pa.array(total(x[places])) for x in self.counts]
        return pa.StructArray.from_arrays([*counts, pa.array(groups, pa.string()), links], fields=list(_TYPE))

    def _add(self, new: list[str]) -> None:
        """Encode and align stretches that are not known yet."""
        self.letters += sum(map(len, new))
        # B adds the blank with which every stretch begins, except to an empty text.
        b, b_of = _flat([x or [self.blank] for x in self.b.encode([x[1:] for x in new], num_threads=1)])
        given = [x.encode() for x in new]
        lengths = np.fromiter(map(len, given), np.int64, len(given))
        inner = sum(not x[-1].isspace() for x in new)
        texts = ["".join(new[:inner]), *new[inner:]]
        a = np.concatenate([np.array(x.ids, np.int64) for x in self.a.encode_batch_fast(texts, add_special_tokens=False)])
        a_of = np.searchsorted(np.cumsum(lengths), np.cumsum(self.a_sizes[a]))
        spelt = self._spelt(b, b_of, given, lengths)
        a, a_of, b, b_of = a[spelt[a_of]], a_of[spelt[a_of]], b[spelt[b_of]], b_of[spelt[b_of]]
        # Ends of all tokens in the joined bytes of the stretches that are spelt; all of them end in both lists.
        at_a, at_b = common_ends(np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b]))
        self.links[0].add(a[at_a], np.bincount(a_of[at_a], minlength=len(new)))
        self.links[1].add(b[at_b], np.bincount(a_of[at_a], minlength=len(new)))
        self.counts = np.hstack((self.counts, [np.bincount(x, minlength=len(new)) for x in (a_of, b_of)]))
        self.spelt = np.concatenate((self.spelt, spelt))
        self.written += self._written(a, at_a, b, at_b, a_of, len(new))

    def _spelt(self, b: np.ndarray, of: np.ndarray, given: list[bytes], lengths: np.ndarray) -> np.ndarray:
        """Whether the tokens of B have the same bytes as the stretch."""
        sizes = self.b_sizes[b]
        ends = np.cumsum(sizes)
        found = self.b_bytes[np.repeat(self.b_starts[b] - ends + sizes, sizes) + np.arange(int(sizes.sum()))]
        same = np.bincount(of, weights=sizes, minlength=len(given)) == lengths
        if same.all() and found.tobytes() == b"".join(given):
            return same
        bounds = np.concatenate(([0], ends))[np.searchsorted(of, np.arange(len(given) + 1))].tolist()
        return np.array([found[x:y].tobytes() == z for x, y, z in zip(bounds, bounds[1:], given)])

    @staticmethod
    def _written(a: np.ndarray, at_a: np.ndarray, b: np.ndarray, at_b: np.ndarray, a_of: np.ndarray, count: int) -> list[str]:
        """The groups of each stretch as text; ``at_a`` and ``at_b`` are the last tokens of the groups."""
        last = a_of[at_a].tolist()
        a, b, found, x, y = list(map(str, a.tolist())), list(map(str, b.tolist())), [""] * count, 0, 0
        for k, i, j in zip(last, (at_a + 1).tolist(), (at_b + 1).tolist()):
            group = f"{a[x] if i - x == 1 else ','.join(a[x:i])}|{b[y] if j - y == 1 else ','.join(b[y:j])}"
            found[k] = f"{found[k]};{group}" if found[k] else group
            x, y = i, j
        return found


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All numbers in a row, and the list each comes from."""
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int64, int(sizes.sum())), np.repeat(np.arange(len(lists)), sizes)
