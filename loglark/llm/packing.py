"""Packing tokenised documents into training sequences of fixed length.

A document is cut into full sequences and one remainder. Remainders are packed
by a plan made from their length histogram alone: all combinations of up to
three length classes that fill a sequence are enumerated, non-negative least
squares finds how often to repeat each one to use up the histogram, the counts
are rounded down, and what is left over is packed greedily. The plan's size
depends on the number of length classes, not on the number of documents.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loglark.llm.byte_pairs import byte_letters
from loglark.operators.links import stored
from loglark.llm.tokens import TokenTable
from loglark.llm.words import give_back, slices

WORDS_KEPT = 300_000  # encoded words that a task remembers
PARTS_KEPT = 30_000  # encoded parts of words; a part takes several times the memory of a word
CLASS_WIDTH = 8  # tokens; remainders are planned as if rounded up to a multiple of this


def packed(
    documents: DataFrame,
    vocabulary: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    length: int = 2048,
    end_id: int = 1,
) -> DataFrame:
    """Every token of every document, in pieces that are placed in sequences of at most ``length`` tokens.

    Returns one row per piece: the id, ``start`` (its document's tokens before
    it), ``length``, ``ids_crc32`` (checksum of its ids as unsigned 32-bit
    little-endian numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` (its
    place there; pieces follow each other without gaps). ``end_id`` ends each
    document, so a NULL or empty text is one token. Documents are cut only where
    a full sequence ends. Rows that repeat an id are packed each. Other columns
    are ignored. ``vocabulary`` is the path of a ``tokenizers`` JSON file whose
    model drops white space.
    """
    with open(vocabulary, encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    pieces = stored(
        texts.mapInArrow(
            lambda batches: _pieces(batches, shared.value, length, end_id),
            f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long",
        )
        .withColumn("class", F.ceil(F.col("length") / CLASS_WIDTH).cast("int"))
        .withColumn("shard", F.pmod(F.xxhash64("id", "start"), F.lit(_shards(documents))).cast("int"))
    )
    numbered, histogram = _numbered(pieces)
    slots = plan(histogram, -(-length // CLASS_WIDTH))
    placed = _placed(numbered, slots)
    before = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).select(
        F.col("id").alias(id_column), "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def _shards(documents: DataFrame) -> int:
    return int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))


# Words of ASCII and common accented letters, and how the vocabulary's model splits them.
PLAIN = re.compile(r"[\x21-\x7e\xc0-\xff]*")
PLAIN_TEXT = re.compile(r"[\x00-\x7e\xc0-\xff]*")
PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|[0-9]|(?:[^\w\s]|_)+")


def _encoder(vocabulary: str) -> Callable[[list[str]], list[list[int]]]:
    """Encodes words. Plain words go straight to the model, which takes half the time of a full call."""
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model, letters = tokenizer.model, {byte: letter for letter, byte in byte_letters().items()}

    def encode(word: str) -> list[int]:
        if "<|" in word or not PLAIN.fullmatch(word):
            return tokenizer.encode(word, add_special_tokens=False).ids
        return [k for part in PARTS.findall(word.lower()) for k in tokenized(part)]

    @lru_cache(maxsize=PARTS_KEPT)
    def tokenized(part: str) -> list[int]:
        return [token.id for token in model.tokenize(part.encode().decode("latin-1").translate(letters))]

    return lambda words: [encode(x) for x in words]


def _pieces(batches: Iterator[pa.RecordBatch], vocabulary: str, length: int, end_id: int) -> Iterator[pa.RecordBatch]:
    table = TokenTable(_encoder(vocabulary), WORDS_KEPT)
    for batch in batches:
        for part in slices(batch, "text", 1 << 19):
            texts = part.column("text").to_pylist()
            # White space separates words and leaves no token, so every word can be encoded by itself.
            ids, bounds = table.lookup([_words(x or "") for x in texts])
            rows: list[tuple] = []
            for k, (a, b) in enumerate(zip(bounds.tolist(), bounds[1:].tolist())):
                own = np.append(ids[a:b], end_id).astype("<u4")
                for start in range(0, len(own), length):
                    piece = own[start : start + length]
                    rows.append((k, start, len(piece), zlib.crc32(piece.tobytes()), len(own)))
            rank, *columns = (pa.array(x, pa.int64()) for x in zip(*rows))
            names = ["id", "start", "length", "ids_crc32", "doc_tokens"]
            yield pa.record_batch([part.column("id").take(rank), *columns], names=names)
    del table
    give_back()


def _words(text: str) -> list[str]:
    """The text cut at blanks and line ends, in lower case where that is the same letter by letter."""
    if text.isascii() or PLAIN_TEXT.fullmatch(text):
        text = text if "<|" in text else text.lower()
    return text.replace("\n", " ").split(" ")


def _numbered(pieces: DataFrame) -> tuple[DataFrame, dict[int, int]]:
    """The pieces with their ``rank`` (from 0) in their length class, and the size of each class.

    Ranks are counted per shard and shifted by the sizes of the shards before,
    so even a class with most of the pieces is spread over all tasks.
    """
    sizes = pieces.groupBy("class", "shard").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("class").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shift = sizes.select("class", "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("shift"))
    inside = F.row_number().over(Window.partitionBy("class", "shard").orderBy("id", "start"))
    numbered = pieces.withColumn("inside", inside).join(shift, ["class", "shard"])
    numbered = numbered.withColumn("rank", F.col("inside") - 1 + F.col("shift")).drop("inside", "shift", "shard")
    return numbered, {r["class"]: r["n"] for r in sizes.groupBy("class").agg(F.sum("n").alias("n")).collect()}


def _placed(numbered: DataFrame, slots: list[tuple[int, int, int, int]]) -> DataFrame:
    """Each piece gets the sequence and slot that the plan has for its class and rank."""
    by_class: dict[int, list] = {}
    for size, slot, sequence, count in slots:
        by_class.setdefault(size, []).append((slot, sequence, count))
    found = {}
    for size, rows in by_class.items():
        slot, sequence, count = map(np.array, zip(*rows))
        found[size] = (np.cumsum(count) - count, slot, sequence)

    @F.arrow_udf("struct<sequence_id:long,slot:int>")
    def place(classes: pa.Array, ranks: pa.Array) -> pa.Array:
        size, rank = classes.to_numpy(), ranks.to_numpy()
        sequences, places = np.zeros(len(size), dtype=np.int64), np.zeros(len(size), dtype=np.int32)
        for each in np.unique(size):
            rows = np.flatnonzero(size == each)
            first, slot, sequence = found[each]
            at = np.searchsorted(first, rank[rows], side="right") - 1
            sequences[rows] = sequence[at] + rank[rows] - first[at]
            places[rows] = slot[at]
        return pa.StructArray.from_arrays([pa.array(sequences), pa.array(places)], names=["sequence_id", "slot"])

    return numbered.withColumn("at", place("class", "rank")).select("*", "at.*").drop("at")


def plan(histogram: dict[int, int], full: int) -> list[tuple[int, int, int, int]]:
    """Place all pieces of a histogram of length classes in sequences of ``full`` classes.

    Returns rows of class, slot, first sequence and number of sequences: the
    next so many pieces of the class go to that slot of consecutive sequences.
    """
    left = np.zeros(full + 1, dtype=np.int64)
    for size, count in histogram.items():
        left[size] = count
    slots, sequence = [], 0

    def use(sizes: list[int], times: int) -> None:
        nonlocal sequence
        for slot, size in enumerate(sizes):
            slots.append((size, slot, sequence, times))
            left[size] -= times
        sequence += times

    if left[full]:
        use([full], int(left[full]))
    shapes = combinations(np.flatnonzero(left), full)
    if shapes:
        used = np.zeros((full + 1, len(shapes)))
        for k, sizes in enumerate(shapes):
            np.add.at(used[:, k], sizes, 1)
        repeats = least_squares(used, left.astype(float))
        for k in np.argsort(-repeats, kind="stable").tolist():
            times = min(int(repeats[k] + 1e-6), *(int(left[x] // shapes[k].count(x)) for x in shapes[k]))
            if times > 0:
                use(shapes[k], times)
    while left.any():  # each turn uses up at least one class
        sizes, room = [], full
        free = left.copy()
        while (fits := np.flatnonzero(free[: room + 1])).size:
            sizes.append(int(fits[-1]))
            free[fits[-1]] -= 1
            room -= sizes[-1]
        use(sizes, min(int(left[x] // sizes.count(x)) for x in set(sizes)))
    return slots


def combinations(sizes: np.ndarray, full: int) -> list[list[int]]:
    """All ways to fill ``full`` exactly with two or three of the sizes, the largest first."""
    there = set(sizes.tolist())
    pairs = [[a, full - a] for a in there if full - a in there and 2 * a >= full]
    return pairs + [[a, b, full - a - b] for a in there for b in there if a >= b >= full - a - b and full - a - b in there]


def least_squares(a: np.ndarray, b: np.ndarray, most: int = 3000) -> np.ndarray:
    """The ``x`` without negative entries that makes ``a @ x`` come closest to ``b`` (active-set method)."""
    limit = 1e-7 * max(1.0, float(np.abs(a.T @ b).max()))
    x = np.zeros(a.shape[1])
    active = np.zeros(len(x), dtype=bool)
    for _ in range(most):
        slope = a.T @ (b - a @ x)
        slope[active] = -np.inf
        best = int(np.argmax(slope))
        if slope[best] <= limit:
            break
        active[best] = True
        while True:
            on = np.flatnonzero(active)
            aim = np.linalg.lstsq(a[:, on], b, rcond=None)[0]
            if (aim > 0).all():
                x[:] = 0
                x[on] = aim
                break
            low = aim <= 0
            step = np.min(x[on][low] / np.maximum(x[on][low] - aim[low], 1e-300))
            x[on] += step * (aim - x[on])
            off = on[low & (x[on] <= 1e-9)]
            x[off] = 0
            active[off if len(off) else on[np.argmin(aim)]] = False
    return x
