"""Near-duplicate documents by min-max hashing.

A document is the set of its distinct word shingles. Under each of a number
of hash functions both the smallest and the largest value of the set are kept,
so a signature needs half the hash evaluations of plain MinHash. Signatures
are cut into bands; documents that agree on a band are candidates and are
compared on their full sets, so every reported link is exact.

With 64 functions and bands of 4 values, a pair at the limit of 0.75 shares no
band about once in 200,000 times, and pairs above the limit far more rarely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglark.operators.links import components, stored
from loglark.llm.words import Words, constants, mix, shingle_sets, slices

FUNCTIONS = 64
BAND = 4
BLOCK_SHINGLES = 1_000_000  # of one block of candidates; a task holds two blocks


def near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 5,
    percent: int = 75,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per document: the id, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links, its own included) and ``kept`` (whether
    it is that document). Words are case-insensitive for A-Z. A text of fewer
    than ``shingle_words`` words is one shingle. Documents with a NULL, empty
    or blank text link with nothing. Rows that repeat an id are handled as
    documents of their own that share the id; a row with a NULL id is kept and
    has a NULL component. Other columns are ignored.

    Documents with equal sets are collapsed first, so copies cost nothing
    further. Candidates are gathered around the smallest document they share
    a band with, and large gatherings are split into pairs of blocks.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    signed = stored(
        texts.mapInArrow(
            lambda batches: _signatures(batches, shingle_words),
            f"id {texts.schema['id'].dataType.simpleString()}, n_shingles long, low long, high long, bands array<long>",
        )
    )
    sets = (
        signed.filter("n_shingles > 0 AND id IS NOT NULL")
        .groupBy("low", "high", "n_shingles")
        .agg(F.min_by(F.struct("id", "bands"), "id").alias("first"))
        .select("low", "high", "n_shingles", "first.*")
    )
    sets = stored(sets)
    banded = sets.select("id", "n_shingles", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("hub"), F.count("*").alias("n")).filter("n > 1").drop("n")
    gathered = stored(banded.join(shared, "band").select("hub", "id", "n_shingles").distinct())
    links = _linked(gathered, texts, shingle_words, percent)
    found = components(links)
    grouped = sets.select("low", "high", "id").join(found, "id", "left").select(
        "low", "high", F.coalesce("component", "id").alias("component_id")
    )
    return (
        signed.drop("bands")
        .join(grouped, ["low", "high"], "left")
        .select(
            F.col("id").alias(id_column),
            "n_shingles",
            F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("component_id") == F.col(id_column), F.lit(True)))
    )


def _signatures(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Per text the size of its set, two sums that name the set, and its band keys."""
    factors = (constants(FUNCTIONS, 3) | np.uint64(1))[:, None]
    weights = constants(BAND, 4) | np.uint64(1)
    places = constants(2 * FUNCTIONS // BAND, 5)
    for batch in batches:
        for part in slices(batch, "text"):
            counts, low, high, bands = [], [], [], []
            for found in shingle_sets(Words(part.column("text"), lower=True), size):
                counts.append(len(found))
                low.append(np.add.reduce(found))
                high.append(np.add.reduce(mix(found)))
                bands.append(mix((_extremes(found, factors).reshape(-1, BAND) * weights).sum(1) + places))
            keys = pa.array(np.concatenate(bands).view(np.int64))
            starts = pa.array(np.arange(len(bands) + 1, dtype=np.int32) * len(places))
            yield pa.record_batch(
                {
                    "id": part.column("id"),
                    "n_shingles": pa.array(counts, pa.int64()),
                    "low": pa.array(np.array(low, dtype=np.uint64).view(np.int64)),
                    "high": pa.array(np.array(high, dtype=np.uint64).view(np.int64)),
                    "bands": pa.ListArray.from_arrays(starts, keys),
                }
            )


def _extremes(found: np.ndarray, factors: np.ndarray, step: int = 1 << 14) -> np.ndarray:
    """The smallest and then the largest value of the set under each hash function."""
    least = np.full(len(factors), ~np.uint64(0))
    most = np.zeros(len(factors), dtype=np.uint64)
    for start in range(0, len(found), step):
        hashed = found[start : start + step] * factors
        np.minimum(least, hashed.min(1), out=least)
        np.maximum(most, hashed.max(1), out=most)
    return np.concatenate((least, most))


def _linked(gathered: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all documents of a gathering whose sets are similar enough."""
    blocks = gathered.groupBy("hub").agg(
        F.ceil(F.sum("n_shingles") / F.lit(BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    with_text = gathered.select("hub", "id").join(texts.dropDuplicates(["id"]), "id").join(blocks, "hub")
    paired = with_text.select(
        "hub", "id", "text", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    )
    # One column names the pair of blocks; grouping by all three would leave a hub's blocks in one task.
    place = F.xxhash64("hub", F.least("own", "other"), F.greatest("own", "other"))
    kind = gathered.schema["id"].dataType.simpleString()
    return paired.select("id", "text", place.alias("place")).groupBy("place").applyInArrow(
        lambda group: _compare(group, size, percent), f"a {kind}, b {kind}"
    )


def _compare(group: pa.Table, size: int, percent: int) -> pa.Table:
    """Compare whole sets. Documents already connected to each other are not compared again."""
    found: list[np.ndarray] = []
    group = group.sort_by("id")
    for batch in group.combine_chunks().to_batches():
        for part in slices(batch, "text"):
            found += shingle_sets(Words(part.column("text"), lower=True), size)
    sizes = np.array([len(x) for x in found])
    starts = np.cumsum(sizes) - sizes
    values, codes = np.unique(np.concatenate(found), return_inverse=True)
    present = np.zeros(len(values), dtype=np.int32)
    part_of = np.arange(len(found))
    a, b = [], []
    for x in range(len(found)):
        if x and part_of[x] == part_of[0]:
            continue  # whatever is not connected to the first document is compared with all others
        own = codes[starts[x] : starts[x] + sizes[x]]
        present[own] = 1
        common = np.add.reduceat(present[codes], starts)
        present[own] = 0
        close = 100 * common >= percent * (sizes[x] + sizes - common)
        for part in np.unique(part_of[close & (part_of != part_of[x])]):
            a.append(x)
            b.append(int(np.flatnonzero(close & (part_of == part))[0]))
            part_of[part_of == part] = part_of[x]
    ids = group.column("id")
    return pa.table({"a": ids.take(pa.array(a, pa.int64())), "b": ids.take(pa.array(b, pa.int64()))})
