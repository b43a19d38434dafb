"""The address filter against a plain loop over all rules; addresses are made up."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from loglark.llm import url_filter

RULES = [
    ("org", "/", "allow"),
    ("a.org", "/es/", "block"),
    ("a.org", "/en/1", "block"),
    ("COM", "/fr/", "allow"),
    ("b.com", "", "block"),
    ("b.com", "/ok", "allow"),
    ("twice.net", "/", "allow"),
    ("twice.net", "/", "block"),
    (None, "/nowhere", "block"),
    ("x.net", "/", "unknown"),
]
VERDICT = "host string, path string, verdict string"


def expected(url, words):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest, maxsplit=1)[0]
        path = re.split("[?#]", rest[len(host) :], maxsplit=1)[0]
        host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    rules = [((h or "").lower(), p, v) for h, p, v in RULES if v in ("allow", "block")]
    fitting = [
        (len(h + p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    if fitting:
        return host, path, max(fitting)[2], max(fitting)[3]
    blocked = set(re.split("[.-]", host)) & set(words)
    return host, path, None, "block" if blocked else "allow"


def test_longest_rule_decides_and_words_block_the_rest(spark):
    rng = random.Random(3)
    hosts = ["a.org", "www.A.org", "ba.org", "b.com", "x.b.com", "c.com", "twice.net", "x.net", "win-casino.net", "casinos.net", "É.org", ""]
    paths = ["", "/", "/es/1", "/en/1?x=/fr/", "/en/2", "/fr/#a", "/ok", "/nowhere", "?q=://b.com/", "/" + "long" * 5000]
    urls = [f"http://{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(400)] + [None, "", "b.com/", "x\n://b.com/ok\n/z"]
    words = url_filter.save_words(spark.createDataFrame([("Casino",), (None,)], "word string"))
    rules = url_filter.save_rules(spark.createDataFrame(RULES, VERDICT))
    rows = spark.createDataFrame([(u, "clash") for u in urls], "url string, rule string")
    found = rows.select("url", url_filter.judged(F.col("url"), rules, words).alias("x")).select("url", "x.*").collect()
    assert len(found) == len(urls)
    for row in found:
        assert tuple(row)[1:] == expected(row.url, ["casino"]), row.url


def test_empty_lists_and_tables(spark):
    rules = url_filter.save_rules(spark.createDataFrame([], VERDICT))
    one = spark.createDataFrame([("http://a.b/c",)], "url string")
    judged = one.select(url_filter.judged(F.col("url"), rules, default="block").alias("x")).select("x.*")
    assert [tuple(r) for r in judged.collect()] == [("a.b", "/c", None, "block")]
    assert judged.filter("false").collect() == []


def test_equal_digests_are_told_apart_by_their_texts(monkeypatch):
    monkeypatch.setattr(url_filter.xxhash, "xxh64_intdigest", lambda data, seed: 7)
    texts = [b"aone", b"btwo", b"athree"]
    table = url_filter.DigestArray(
        np.full(3, 7, np.uint64), np.cumsum([len(x) for x in texts]), np.frombuffer(b"".join(texts), np.uint8)
    )
    found, blocks = table.find(["two", "four", "three"])
    assert found.tolist() == [True, False, True]
    assert blocks.tolist() == [True, False, False]
