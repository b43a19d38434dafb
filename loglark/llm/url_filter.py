"""Allow and block lists of web addresses as sorted digest arrays.

A list is saved as three files in the cluster's shared folder: the 64-bit
xxhash digests of its entries in ascending order, where each entry's text
ends, and the texts themselves. Every machine fetches the files once and its
Python workers map them into memory, so they share one copy and read only the
pages they touch. Addresses are looked up many at a time by binary search, and
a digest that matches counts only if the stored text is the one looked for.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyspark
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglark.session import run_folder
from loglark.storage import _fs

SEED = 42  # of Spark's own xxhash64, so that both sides compute equal digests
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FLUSHED = 1 << 20  # bytes gathered before they are written


class SavedList(NamedTuple):
    """Names of a list's files, and the different lengths of the paths in it."""

    digests: str
    ends: str
    texts: str
    path_lengths: tuple[int, ...] = (0,)


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; else empty."""
    return F.translate(_part(url, 1), UPPER, LOWER)


def path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return _part(url, 2)


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def save_rules(rules: DataFrame) -> SavedList:
    """Save a table of rules with the columns ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).

    NULL in ``host`` or ``path`` counts as empty; rows with another verdict are
    left out. If a host and path are listed with both verdicts, they are blocked.
    The rules are sorted by Spark and pass through this program a partition at
    a time, so a long list needs disk, not memory.
    """
    entries = rules.filter(F.col("verdict").isin("allow", "block")).select(
        F.translate(F.coalesce("host", F.lit("")), UPPER, LOWER).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    lengths = [row[0] for row in entries.select(F.length("path")).distinct().collect()]
    merged = entries.groupBy(F.concat("host", "path").alias("entry")).agg(F.max("verdict").alias("verdict"))
    return _save(merged)._replace(path_lengths=tuple(sorted(lengths)))


def save_words(words: DataFrame) -> SavedList:
    """Save the words in the column ``word``, such as those that block a host."""
    lower = F.translate("word", UPPER, LOWER)
    return _save(words.filter("word IS NOT NULL").select(lower.alias("entry")).distinct().withColumn("verdict", F.lit("block")))


def _save(entries: DataFrame) -> SavedList:
    """Write ``entry`` and ``verdict`` by ascending unsigned digest; the verdict's first letter leads the text."""
    spark = entries.sparkSession
    folder = run_folder(spark, "address-list")
    saved = SavedList(*(f"{folder}/{folder[-12:]}-{name}" for name in SavedList._fields[:3]))
    fs, _ = _fs(spark, folder)
    files = [fs.create(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)) for name in saved[:3]]
    waiting, end = [bytearray(), bytearray(), bytearray()], 0
    digest = F.xxhash64("entry")
    # Spark's digests are signed; negative ones are the upper half.
    ordered = entries.select("entry", "verdict", digest.alias("digest")).orderBy(F.col("digest") < 0, "digest", "entry")
    for row in ordered.toLocalIterator():
        text = (row.verdict[0] + row.entry).encode()
        end += len(text)
        waiting[0] += (row.digest % (1 << 64)).to_bytes(8, "little")
        waiting[1] += end.to_bytes(8, "little")
        waiting[2] += text
        if len(waiting[2]) > FLUSHED:
            _flush(files, waiting)
    _flush(files, waiting)
    for file, name in zip(files, saved):
        file.close()
        spark.sparkContext.addFile(name)
    return saved


def _flush(files: list, waiting: list[bytearray]) -> None:
    for file, data in zip(files, waiting):
        file.write(bytes(data))
        data.clear()


def judged(url: Column, rules: SavedList, words: SavedList | None = None, default: str = "allow") -> Column:
    """A struct of ``host``, ``path``, ``rule`` and ``verdict`` for a column of addresses.

    A rule fits its host and all subdomains if the address's path begins with
    the rule's path. The longest rule that fits decides, counting the
    characters of host and path, and among equally long ones that with the
    longer host; ``rule`` is its host and path. Without a rule, ``rule`` is NULL
    and an address is blocked if a part of its host between dots and hyphens
    is among ``words``; else ``default`` holds. NULL and texts without ``://``
    have an empty host and path.
    """

    @F.arrow_udf("struct<host: string, path: string, rule: string, verdict: string>")
    def judge(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        found = _judge(hosts.to_pylist(), paths.to_pylist(), rules, words, default)
        return pa.StructArray.from_arrays([hosts, paths, *found], ["host", "path", "rule", "verdict"])

    # Else Spark may look an address up once for each field that is read.
    return judge.asNondeterministic()(host(url), path(url))


def _judge(hosts: list[str], paths: list[str], rules: SavedList, words: SavedList | None, default: str) -> list[pa.Array]:
    table, lengths = _mapped(*rules[:3]), rules.path_lengths
    above = {x: _domains(x) for x in set(hosts)}
    candidates, owners = [], []
    for k, (name, place) in enumerate(zip(hosts, paths)):
        own = [domain + place[:n] for domain in above[name] for n in lengths if n <= len(place)]
        own.sort(key=len, reverse=True)  # of equal length, the longer host stays first
        candidates += own
        owners += [k] * len(own)
    found, blocks = table.find(candidates)
    rule, verdict = [None] * len(hosts), [None] * len(hosts)
    for at in np.flatnonzero(found)[::-1].tolist():  # the first candidate of each address is written last
        rule[owners[at]], verdict[owners[at]] = candidates[at], "block" if blocks[at] else "allow"
    blocked = _with_words(above, words) if words else {}
    verdict = [x or ("block" if name in blocked else default) for x, name in zip(verdict, hosts)]
    return [pa.array(rule, pa.string()), pa.array(verdict, pa.string())]


def _domains(name: str) -> list[str]:
    """The host itself and every domain above it, the longest first."""
    parts = name.split(".")
    return [".".join(parts[k:]) for k in range(len(parts))]


def _with_words(hosts: Sequence[str], words: SavedList) -> set[str]:
    pairs = [(name, word) for name in hosts for word in name.replace("-", ".").split(".")]
    found, _ = _mapped(*words[:3]).find([word for _, word in pairs])
    return {pairs[at][0] for at in np.flatnonzero(found).tolist()}


@lru_cache(maxsize=8)
def _mapped(digests: str, ends: str, texts: str) -> DigestArray:
    fetched = [pyspark.SparkFiles.get(name.rsplit("/", 1)[1]) for name in (digests, ends, texts)]
    return DigestArray(*(_map(name, kind) for name, kind in zip(fetched, ("<u8", "<i8", "u1"))))


def _map(name: str, kind: str) -> np.ndarray:
    with open(name, "rb") as file:
        empty = not file.read(1)
    return np.zeros(0, kind) if empty else np.memmap(name, kind, mode="r")


class DigestArray:
    """Digests in ascending order; text ``k`` is ``texts[ends[k - 1]:ends[k]]``, its first letter the verdict's."""

    def __init__(self, digests: np.ndarray, ends: np.ndarray, texts: np.ndarray):
        self.digests, self.ends, self.texts = digests, ends, texts

    def find(self, keys: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """For each key whether it is in the list, and whether its verdict is to block."""
        found, blocks = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
        data = [key.encode() for key in keys]
        wanted = np.fromiter((xxhash.xxh64_intdigest(x, SEED) for x in data), np.uint64, len(keys))
        places = np.searchsorted(self.digests, wanted)
        open_ = np.arange(len(keys))
        while len(open_):
            open_ = open_[places[open_] < len(self.digests)]
            open_ = open_[self.digests[places[open_]] == wanted[open_]]
            for at in open_.tolist():
                place = int(places[at])
                text = self.texts[int(self.ends[place - 1]) if place else 0 : int(self.ends[place])].tobytes()
                if text[1:] == data[at]:
                    found[at], blocks[at] = True, text[:1] == b"b"
            open_ = open_[~found[open_]]  # another text with the same digest may follow
            places[open_] += 1
        return found, blocks
