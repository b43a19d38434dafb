"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. Its verdict is one bit of a number
that is stored beside the measurements; a policy is a set of rules, also a
number. Applying another policy, or finding what each rule alone removes, then
takes a bitwise operation on the ledger and never reads the texts again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglark.llm.words import Words, runs, slices

REPEAT_WORDS = 8
MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letter_words",
)

# Rule names and the condition under which a document fails, in terms of the measurements.
# The place in this list is the rule's bit: add new rules at the end.
RULES = (
    ("few_words", "n_words < 20"),
    ("repeated_words", "100 * n_repeat_words > 30 * n_words"),
    ("short_words", "2 * word_chars < 5 * n_words"),
    ("long_words", "word_chars > 15 * n_words"),
    ("many_symbols", "100 * n_symbols > 25 * n_words"),
    ("repeated_lines", "2 * n_dup_lines > n_lines"),
    ("few_letters", "100 * n_letter_words < 70 * n_words"),
)

# A policy never changes once documents were filtered by it; a new one gets a new name.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": tuple(name for name, _ in RULES),
}

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))
_LETTERS = np.array([x >= 0x80 or chr(x).isalpha() for x in range(256)])


def bits(names: tuple[str, ...]) -> int:
    """The rules as one number."""
    places = {name: k for k, (name, _) in enumerate(RULES)}
    return sum(1 << places[name] for name in names)


def ledger(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: the id, all measurements and ``failed``, the bits of the rules it fails.

    Words are separated by blanks, tabs and line breaks. NULL, empty and blank
    texts have no words and fail ``few_words`` only. Other columns are ignored.
    """
    measured = documents.select(
        F.col(id_column).alias("id"), measurements(F.col(text_column).cast("string")).alias("m")
    ).select(F.col("id").alias(id_column), "m.*")
    failed = [F.when(F.expr(fails), F.lit(1 << k)).otherwise(0) for k, (_, fails) in enumerate(RULES)]
    return measured.withColumn("failed", sum(failed[1:], failed[0]).cast("long"))


def passes(failed: Column, policy: str) -> Column:
    """Whether a document with these failure bits satisfies the policy."""
    return failed.bitwiseAND(F.lit(bits(POLICIES[policy]))) == 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy, how many documents fail it and how many fail no other rule.

    Documents are first counted by their bits, so the rules are compared over a
    table with at most one row per combination of failures.
    """
    used = bits(POLICIES[policy])
    counts = rows.groupBy(F.col("failed").bitwiseAND(F.lit(used)).alias("failed")).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(bits((name,))).alias("bit")) for name in POLICIES[policy]])
    each = counts.select("failed", "n", F.explode(rules).alias("r")).select("failed", "n", "r.*")
    return each.groupBy("rule").agg(
        F.sum(F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("failed") == F.col("bit"), F.col("n")).otherwise(0)).alias("n_failed_only"),
    )


def measurements(texts: Column) -> Column:
    """Counts that the rules are about, as a struct.

    ``word_chars`` are the characters in words, ``n_lines`` the lines with a
    word and ``n_dup_lines`` those of them that equal an earlier line.
    ``n_repeat_words`` are the words inside any run of 8 words that the text
    has twice or more.
    """

    @F.arrow_udf("struct<" + ",".join(f"{x}:long" for x in MEASURES) + ">")
    def measure(column: pa.Array) -> pa.Array:
        parts = [_measure(part.column(0)) for part in slices(pa.record_batch({"text": column}), "text")]
        counts = np.concatenate(parts, axis=1) if parts else np.zeros((len(MEASURES), 0), dtype=np.int64)
        return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in counts], names=list(MEASURES))

    return measure(texts)


def _measure(texts: pa.Array) -> np.ndarray:
    words = Words(texts)
    counts = np.diff(words.bounds)
    begins = words.offsets[:-1]
    inside = words.inside & ((words.data & 0xC0) != 0x80)  # the first byte of each character
    per_text = lambda marks: np.add.reduceat(marks, begins, dtype=np.int64)
    letters = np.zeros(len(texts), dtype=np.int64)
    if len(words.starts):
        lettered = np.logical_or.reduceat(_LETTERS[words.data], words.starts)
        before = np.concatenate(([0], np.cumsum(lettered)))
        letters = before[words.bounds[1:]] - before[words.bounds[:-1]]
    every = runs(words.hashes, REPEAT_WORDS)
    repeated = [
        repeated_words(every[a : b - REPEAT_WORDS + 1]) if b - a > REPEAT_WORDS else 0
        for a, b in zip(words.bounds.tolist(), words.bounds[1:].tolist())
    ]
    lines = [[x for x in (text or "").split("\n") if x.strip(" \t\r\v\f")] for text in texts.to_pylist()]
    n_lines = np.array([len(x) for x in lines])
    different = np.array([len(set(x)) for x in lines])
    chars, symbols = per_text(inside), per_text(_SYMBOLS[words.data])
    return np.stack([counts, chars, symbols, n_lines - different, repeated, n_lines, letters])


def repeated_words(found: np.ndarray) -> int:
    """How many words lie in runs that occur twice or more, given the hash of the run at each word."""
    order = np.argsort(found, kind="stable")
    same = found[order[1:]] == found[order[:-1]]
    if not same.any():
        return 0
    starts = np.unique(np.concatenate((order[1:][same], order[:-1][same])))
    return int(np.minimum(np.diff(starts, append=starts[-1] + REPEAT_WORDS), REPEAT_WORDS).sum())
