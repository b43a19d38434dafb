"""Token alignment against a plain comparison of both lists of token ends; texts are made up."""

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loglark.llm import token_alignment
from loglark.llm.byte_pairs import byte_letters

PARTS = ["a", "the", " the", "  ", " ", "\n", "\t", "\r\n", ";\r", "é", "\u3000", "'s", "12", "\x1c", "\x85", "\xa0", "😀",
         "中文", "\u200b", "\x00", "<|endoftext|>", "<s>", "<0x41>", "naïve", "tokenization", ").", "I'll"]


def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def plain():
    a = Tokenizer.from_file(files()[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=files()[1])
    letters = byte_letters()

    def groups(text):
        if not text:
            return []
        ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        pieces_a = [bytes(letters[c] for c in a.id_to_token(k)) for k in ids_a]
        pieces_b = [
            bytes([int(b.id_to_piece(k)[3:-1], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode()
            for k in ids_b
        ]
        if b"".join(pieces_a) != (" " + text).encode() or b"".join(pieces_b) != (" " + text).encode():
            return []
        ends = [np.cumsum([len(x) for x in pieces]).tolist() for pieces in (pieces_a, pieces_b)]
        found, i, j = [], 0, 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            at = ends[0].index(end) + 1, ends[1].index(end) + 1
            found.append((ids_a[i : at[0]], ids_b[j : at[1]]))
            i, j = at
        return found

    return groups


def test_groups_counts_and_scores(spark, plain):
    rng = random.Random(5)
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(12))) for _ in range(1500)]
    texts += [None, "", " ", "a ", "holds ▁ itself", "word " * 20_000, "unbroken" * 2_000]
    rows = spark.createDataFrame([(k, x, "clash") for k, x in enumerate(texts)], "id long, text string, groups string")
    found = rows.select("id", token_alignment.aligned(F.col("text"), *files(), spark).alias("x")).select("id", "x.*").cache()
    expected = {k: plain(x) for k, x in enumerate(texts)}
    listed = found.withColumn("groups", token_alignment.id_lists(F.col("groups"))).collect()
    assert {r.id: [(x.a, x.b) for x in r.groups] for r in listed} == expected
    assert {r.id: (r.n_a, r.n_b) for r in listed} == {
        k: (sum(len(a) for a, _ in x), sum(len(b) for _, b in x)) for k, x in expected.items()
    }
    assert sum(map(bool, expected.values())) > 1000

    linked = {k: [(a[-1], b[-1]) for a, b in x] for k, x in expected.items()}
    count = Counter(x for pairs in linked.values() for x in pairs)
    most = {}
    for (_, b), n in count.items():
        most[b] = max(n, most.get(b, 0))
    counts = token_alignment.link_counts(found)
    assert {(r.a, r.b): (r["count"], r.best) for r in counts.collect()} == {x: (n, n == most[x[1]]) for x, n in count.items()}
    scores = found.select("id", token_alignment.scored(F.col("links"), counts).alias("x")).select("id", "x.*")
    assert {tuple(r) for r in scores.collect()} == {
        (k, sum(count[x] == most[x[1]] for x in pairs), sum(count[x] for x in pairs)) for k, pairs in linked.items()
    }


def test_nothing_to_align(spark):
    rows = spark.createDataFrame([(None,), ("",)], "text string")
    found = rows.select(token_alignment.aligned(F.col("text"), *files(), spark).alias("x")).select("x.*")
    assert [r.n_a for r in found.collect()] == [0, 0]
    counts = token_alignment.link_counts(found)
    assert counts.count() == 0
    assert [tuple(r) for r in found.select(token_alignment.scored(F.col("links"), counts).alias("x")).select("x.*").collect()] == [(0, 0)] * 2


def test_common_ends_at_uneven_lists():
    rng = np.random.default_rng(2)
    for _ in range(500):
        a, b = (np.unique(rng.integers(0, rng.integers(1, 300), rng.integers(0, 80))) for _ in range(2))
        at_a, at_b = token_alignment.common_ends(a, b)
        assert a[at_a].tolist() == b[at_b].tolist() == np.intersect1d(a, b).tolist()
