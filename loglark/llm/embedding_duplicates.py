"""Near-duplicate embeddings by randomly rotated binary codes.

Vectors with equal labels meet in hash tables: in each table a vector's key is
its largest coordinate under two random rotations, which close vectors share
more often than not. Where they meet, pairs are first estimated from codes of
one bit per rotated dimension. With each code a correction factor is stored,
the inner product of the vector with its own code, which makes the estimate
unbiased; its confidence bound says which pairs may reach the limit, and only
these are computed again from the vectors in double precision.

At a cosine of 0.98, 16 tables miss a pair about once in 200,000 times.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglark.operators.links import components, stored

TABLES = 16
BLOCK = 4096  # vectors of one key that are compared at once
GROUP = 20_000  # rows of one task's call
DEVIATIONS = 5.0  # width of the confidence bound


def near_duplicate_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    cosine: float = 0.98,
) -> DataFrame:
    """Link vectors of equal label whose cosine is ``cosine`` or more.

    Returns one row per vector: the id, ``n_links`` (other rows linked
    directly), ``component_id`` (the smallest id reachable over links, its own
    included) and ``kept`` (whether it is that vector). Vectors link with
    nothing if their label is NULL or if they are NULL, empty, zero or hold a
    NULL or non-finite component; vectors of different length never link. Rows
    that repeat an id count as separate vectors; a NULL id has a NULL
    component. Other columns are ignored.

    Equal vectors are collapsed first. Keys shared by very many vectors are
    split into pairs of blocks. A pair is counted in the first table where it
    meets.
    """
    rows = vectors.select(
        F.col(id_column).alias("id"),
        F.col(vector_column).cast("array<double>").alias("vector"),
        F.col(label_column).alias("label"),
    )
    finite = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    name = [F.xxhash64("vector").alias("low"), F.xxhash64(F.lit(1), "vector").alias("high")]
    distinct = stored(
        rows.filter("usable")
        .groupBy("label", "vector")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        .select("*", *name)
    )
    found = stored(_linked(distinct, cosine))
    joined = components(found.filter("other IS NOT NULL").select(F.col("id").alias("a"), F.col("other").alias("b")))
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    known = (
        distinct.join(counts, "id", "left")
        .join(joined, "id", "left")
        .select(
            "label",
            "low",
            "high",
            (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    keyed = rows.select("id", F.when(F.col("usable"), F.col("label")).alias("label"), *name)
    return keyed.join(known, ["label", "low", "high"], "left").select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "id") == F.col("id"), F.lit(True)).alias("kept"),
    )


@lru_cache(maxsize=8)
def rotations(size: int) -> np.ndarray:
    """Fixed random rotations: two per table, and one for the codes."""
    draws = np.random.default_rng(size).normal(size=(2 * TABLES + 1, size, size))
    return np.stack([np.linalg.qr(x)[0] for x in draws])


def _largest(rotated: np.ndarray) -> np.ndarray:
    at = np.abs(rotated).argmax(1)
    return 2 * at + (rotated[np.arange(len(at)), at] > 0)


def coded(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Table keys, signs of the rotated coordinates and correction factors of unit vectors."""
    size = unit.shape[1]
    *tables, code = rotations(size)
    keys = [_largest(unit @ a) * 2 * size + _largest(unit @ b) for a, b in zip(tables[::2], tables[1::2])]
    rotated = unit @ code
    return np.stack(keys, axis=1), rotated > 0, np.abs(rotated).sum(1) / math.sqrt(size)


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = np.asarray([len(x) for x in batch.column("vector")])
        for size in np.unique(lengths):
            part = batch.take(pa.array(np.flatnonzero(lengths == size)))
            vectors = _matrix(part.column("vector"))
            keys, signs, factors = coded(vectors / np.linalg.norm(vectors, axis=1)[:, None])
            starts = pa.array(np.arange(len(keys) + 1, dtype=np.int32) * TABLES)
            yield pa.record_batch(
                {
                    "id": part.column("id"),
                    "label": part.column("label"),
                    "copies": part.column("copies"),
                    "vector": part.column("vector"),
                    "keys": pa.ListArray.from_arrays(starts, pa.array(keys.ravel(), pa.int32())),
                    "code": pa.array([x.tobytes() for x in np.packbits(signs, axis=1)], pa.binary()),
                    "factor": pa.array(factors),
                }
            )


def _linked(distinct: DataFrame, cosine: float) -> DataFrame:
    """Rows of ``id``, ``n`` (vectors linked, copies included) and ``other`` (a link that connects two parts)."""
    kinds = {x.name: x.dataType.simpleString() for x in distinct.schema}
    codes = stored(
        distinct.select("id", "label", "copies", "vector").mapInArrow(
            _codes,
            f"id {kinds['id']}, label {kinds['label']}, copies long, vector array<double>, "
            "keys array<int>, code binary, factor double",
        )
    )
    met = codes.select("id", F.size("vector").alias("size"), "label", F.posexplode("keys").alias("table", "key"))
    meeting = ["label", "size", "table", "key"]
    shared = met.groupBy(*meeting).agg(F.count("*").alias("n")).filter("n > 1")
    total = shared.agg(F.sum("n")).first()[0] or 0
    groups = max(1, math.ceil(total / GROUP))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    paired = (
        met.join(shared.withColumn("blocks", blocks), meeting)
        .withColumn("own", own)
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("i", F.least("own", "with"))
        .withColumn("j", F.greatest("own", "with"))
        .select("id", "table", "own", "i", "j", F.xxhash64(*meeting, "i", "j").alias("place"))
        .withColumn("group", F.pmod("place", F.lit(groups)))
    )
    rows = paired.join(codes.drop("label"), "id")
    return rows.groupBy("group").applyInArrow(
        lambda group: _compare(group, cosine), f"id {kinds['id']}, n long, other {kinds['id']}"
    )


def _compare(group: pa.Table, cosine: float) -> pa.Table:
    """Compare the vectors of each meeting place, one place after the other."""
    group = group.combine_chunks().sort_by([("place", "ascending"), ("id", "ascending")])
    places = group.column("place").to_numpy()
    cuts = [0, *(np.flatnonzero(np.diff(places)) + 1).tolist(), len(places)]
    ids, counts, ends, others = [], [], [], []
    for start, end in zip(cuts, cuts[1:]):
        part = group.slice(start, end - start)
        n, a, b = _links(part, cosine)
        rows = np.flatnonzero(n)
        ids.append(start + rows)
        counts.append(n[rows])
        ends += [start + x for x in a]
        others += [start + x for x in b]
    id_column = group.column("id")
    take = np.concatenate([*ids, np.array(ends, dtype=np.int64)])
    other = pa.array([None] * (len(take) - len(ends)) + others, pa.int64())
    counts = np.concatenate([*counts, np.zeros(len(ends), dtype=np.int64)])
    return pa.table({"id": id_column.take(pa.array(take)), "n": pa.array(counts), "other": id_column.take(other)})


def _links(part: pa.Table, cosine: float, step: int = 512) -> tuple[np.ndarray, list[int], list[int]]:
    column = lambda name: part.column(name).combine_chunks()
    vectors = _matrix(column("vector"))
    size = vectors.shape[1]
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    keys, copies, own = _matrix(column("keys")), column("copies").to_numpy(), column("own").to_numpy()
    table, across = int(part.column("table")[0].as_py()), part.column("i")[0].as_py() != part.column("j")[0].as_py()
    bits = np.frombuffer(b"".join(column("code").to_pylist()), dtype=np.uint8).reshape(len(unit), -1)
    signs = (np.unpackbits(bits, axis=1, count=size).astype(np.float32) * 2 - 1) / np.float32(math.sqrt(size))
    factors = column("factor").to_numpy()
    rotated = (unit @ rotations(size)[-1]).astype(np.float32)
    # For vectors at the limit the estimate deviates by this much, times a standard normal value.
    spread = np.sqrt((1 - np.minimum(factors, 1) ** 2) * (1 - cosine**2) / max(1, size - 1)) / factors
    least = (cosine - DEVIATIONS * spread) * factors - 1e-6

    counts = np.zeros(len(unit), dtype=np.int64)
    part_of, a, b = np.arange(len(unit)), [], []
    for start in range(0, len(unit), step):
        rows = slice(start, start + step)
        x, y = np.nonzero(signs[rows] @ rotated.T >= least[rows, None])
        apart = (x + start != y) & ((own[x + start] != own[y]) if across else True)
        x, y = x[apart] + start, y[apart]
        near = np.concatenate(
            [np.einsum("ij,ij->i", unit[x[k : k + 65536]], unit[y[k : k + 65536]]) for k in range(0, len(x), 65536)]
            or [np.zeros(0)]
        )
        linked = near >= cosine
        x, y = x[linked], y[linked]
        first = ~(keys[x, :table] == keys[y, :table]).any(1)
        x, y = x[first], y[first]
        np.add.at(counts, x, copies[y])
        for each in np.unique(x).tolist():
            close = y[x == each]
            for part_id in np.unique(part_of[close]).tolist():
                if part_id != part_of[each]:
                    a.append(each)
                    b.append(int(close[part_of[close] == part_id][0]))
                    part_of[part_of == part_id] = part_of[each]
    return counts, a, b
