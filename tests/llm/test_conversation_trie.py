"""The conversation trie against a plain dictionary of all beginnings; conversations are made up."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from loglark.llm import conversation_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def plain(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        ends[turns].append(conv_id)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    children = Counter(x[:-1] for x in members if x)
    leaves, saved = Counter(), Counter()
    for x in members:
        own = (len(members[x]) - 1) * len(x[-1][1].encode()) if x else 0
        for depth in range(len(x) + 1):
            leaves[x[:depth]] += not children[x]
            saved[x[:depth]] += own
    digest = lambda ids: hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    return Counter(
        (ids[0], len(x), members[x[:-1]][0] if x else None, len(ids), children[x], leaves[x], saved[x], digest(ends[x]))
        for x, ids in members.items()
    )


@pytest.mark.parametrize("per_shard", [500_000, 30, 3])
def test_nodes_equal_plain_beginnings(spark, monkeypatch, per_shard):
    monkeypatch.setattr(conversation_trie, "TURNS_PER_SHARD", per_shard)
    rng = random.Random(per_shard)
    texts = ["", "a", "é", "long " * 50]
    conversations = {k: tuple(("user", rng.choice(texts)) for _ in range(rng.randrange(5))) for k in range(-5, 120)}
    conversations |= {k: (("user", "a"), ("bot", "a")) for k in range(200, 260)}  # many copies
    conversations[300] = tuple(("user", "a") for _ in range(400))
    rows = [
        (k, n or None, role, text or None, "clash") for k, turns in conversations.items() for n, (role, text) in enumerate(turns)
    ]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(k,) for k in [*conversations, None]], "conv_id long")
    found = conversation_trie.conversation_trie(spark.createDataFrame([*rows, (None, 1, "user", "a", "")], SCHEMA), ids)
    assert found.columns == ["conv_id", "depth", "parent_conv_id", *conversation_trie.COUNTS, "ends_sha256"]
    assert Counter(map(tuple, found.collect())) == plain(conversations)


def test_no_conversations_and_no_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversation_trie.conversation_trie(none).collect() == []
    ids = spark.createDataFrame([(4,), (3,)], "conv_id long")
    assert Counter(map(tuple, conversation_trie.conversation_trie(none, ids).collect())) == plain({3: (), 4: ()})
