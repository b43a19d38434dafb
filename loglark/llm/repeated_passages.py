"""Near-duplicate passages by compact windows.

A document is a sequence of word shingles. For one hash function, all its
sub-sequences that have their smallest hash at the same place are described by
one window: the place and how far a sub-sequence may reach to either side.
These windows are the nodes of the Cartesian tree over the hashes, and only
about two per 25 words are wide enough to hold a passage. Documents that share
a smallest hash hold passages with equal signatures inside the two windows;
there, and only there, the shingles themselves are compared.

Windows with a smallest hash in common are compared unless passages found
before already connect them. Where they are too many for one task, they are
dealt to blocks. One document, the hub, is in every block; windows that are not
connected with it then visit all other blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglark.operators.links import stored
from loglark.llm.words import Words, constants, mix, runs, slices

SHINGLE = 5
FUNCTIONS = 4  # a passage at a similarity of 0.75 shares no smallest hash in 1 of 256 cases
WITH_HUB = -1  # the class of windows that are connected with the hub's
GATHERED = 500  # documents that are compared with each other in one task's call
TOGETHER = 100  # documents of small groups that share a call, on average

_PLACES = "array<struct<key:long,left:int,center:int,right:int,class:long>>"
_WINDOWS = pa.list_(
    pa.struct(
        [("key", pa.int64()), *[(x, pa.int32()) for x in ("left", "center", "right")], ("class", pa.int64())]
    )
)


def repeated_passages(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 50, percent: int = 75
) -> DataFrame:
    """Passages of ``words`` or more words that another document has in equal or similar form.

    Returns one row per pair of passages: the document's id, ``start`` and ``end``
    (its words from ``start`` up to ``end``), and ``copy_id``, ``copy_start`` and
    ``copy_end`` for the passage in the other document. The five-word shingles of
    both have a Jaccard similarity of ``percent`` or more. Similar passages are
    always connected, by a row of their own or by a chain of rows whose passages
    overlap, so n copies of a passage give about n rows, not all pairs. Documents
    of equal text are paired with the one of the smallest id, which stands for
    them in all other rows. Words are case-insensitive for A-Z. NULL, empty and
    shorter texts have no passages; rows that repeat both id and text are one
    document; repeats inside a document do not count. Other columns are ignored.
    """
    least = words - SHINGLE + 1
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    texts = texts.filter("text IS NOT NULL").withColumn("doc", F.xxhash64("text"))
    kind = texts.schema["id"].dataType.simpleString()
    same_key, no_class = Window.partitionBy("key"), F.lit(None).cast("long").alias("class")
    gathered = stored(
        texts.select("doc", "text")
        .mapInArrow(lambda batches: _windows(batches, least), "key long, doc long, left int, center int, right int")
        .withColumns({"hub": F.min("doc").over(same_key), "last": F.max("doc").over(same_key)})
        .filter("hub < last")
        .groupBy("hub", "doc")
        .agg(F.collect_set(F.struct("key", "left", "center", "right", no_class)).alias("windows"))
    )
    blocks = gathered.groupBy("hub").agg(F.ceil(F.count("*") / F.lit(GATHERED)).cast("int").alias("blocks"))
    own = F.array(F.pmod(F.xxhash64(F.lit(2), "doc"), F.col("blocks")).cast("int"))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    placed = gathered.join(blocks, "hub").withColumn(
        "block", F.explode(F.when(F.col("doc") == F.col("hub"), every).otherwise(own))
    )
    # Small groups share calls, since a call of its own costs more than most of them.
    calls = F.pmod(F.xxhash64("hub"), F.lit(gathered.count() // TOGETHER + 1))
    placed = placed.withColumn("call", F.when(F.col("blocks") == 1, calls).otherwise(F.xxhash64("hub", "block")))
    different = texts.groupBy("doc").agg(F.min("id").alias("id"), F.first("text").alias("text"))
    passage = f"id {kind}, start int, end int, copy_id {kind}, copy_start int, copy_end int"
    schema = f"{passage}, hub long, doc long, block int, blocks int, text string, first int, apart boolean"
    schema = f"{schema}, windows {_PLACES}"
    rows = placed.withColumns({"home": F.col("block"), "first": F.lit(0)}).join(different, "doc")
    near = stored(_compared(rows.mapInArrow(_stretches, rows.schema), least, percent, schema))
    # Of documents in several blocks, all windows come back with their class and text; those apart from the hub visit.
    settled = near.filter("hub IS NOT NULL").drop("start", "end", "copy_id", "copy_start", "copy_end")
    alone = F.filter("windows", lambda x: x["class"] != WITH_HUB)
    visitors = settled.filter("apart").withColumnRenamed("block", "home")
    visitors = visitors.withColumns({"windows": alone, "block": F.explode(every)})
    found = near
    if not visitors.isEmpty():
        visited = settled.withColumn("home", F.col("block")).join(visitors.select("hub").distinct(), "hub")
        both = visited.unionByName(visitors.filter("block != home")).drop("apart")
        both = both.withColumn("call", F.xxhash64("hub", "block"))
        found = near.union(_compared(both, least, percent, schema))
    sizes = stored(texts.select("doc", "id", F.arrow_udf(_word_counts, "int")("text").alias("end")))
    sizes = sizes.filter(F.col("end") >= words)
    copies = sizes.distinct().join(sizes.groupBy("doc").agg(F.min("id").alias("copy_id")), "doc")
    equal = copies.filter("NOT id <=> copy_id").selectExpr(
        "id", "0 AS start", "end", "copy_id", "0 AS copy_start", "end AS copy_end"
    )
    found = found.filter("hub IS NULL").select(equal.columns).distinct()
    return found.union(equal).withColumnRenamed("id", id_column)


def _word_counts(texts: pa.Array) -> pa.Array:
    counts = [np.zeros(0, dtype=np.int64)]
    for part in slices(pa.record_batch({"text": texts}), "text"):
        words = Words(part.column("text"), hashed=False)
        begins = words.inside & ~np.append(False, words.inside[:-1])
        counts.append(np.add.reduceat(begins, words.offsets[:-1], dtype=np.int64))
    return pa.array(np.concatenate(counts), pa.int32())


def _compared(rows: DataFrame, least: int, percent: int, schema: str) -> DataFrame:
    """Compare the documents of each block; passages found, and rows with a hub for the windows of large groups."""
    return rows.groupBy("call", F.col("blocks") > 1).applyInArrow(lambda group: _compare(group, least, percent), schema)


def compact_windows(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, least: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First place, place of the smallest value and end of all windows of ``least`` or more values.

    ``starts`` and ``ends`` bound the sequences in ``values``, in order. All windows of one depth are
    found at once. A smallest value that occurs several times gives one window for each place.
    """
    found = [(starts[:0],) * 3]
    while (wide := ends - starts >= least).any():
        starts, ends = starts[wide], ends[wide]
        sizes = ends - starts
        before = np.cumsum(sizes) - sizes
        places = np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))
        own = values[places]
        smallest = np.flatnonzero(own == np.repeat(np.minimum.reduceat(own, before), sizes))
        window, centers = np.searchsorted(before, smallest, "right") - 1, places[smallest]
        kept = np.ones(len(centers), dtype=bool)
        counts = np.bincount(window, minlength=len(starts))
        for k in np.flatnonzero(counts > 2).tolist():
            a, b = np.searchsorted(window, (k, k + 1))
            kept[a:b] = np.isin(centers[a:b], _needed(centers[a:b].tolist(), least))
        found.append((starts[window[kept]], centers[kept], ends[window[kept]]))
        # What lies between the smallest values; windows do not overlap, so both ends stay in order.
        starts, ends = np.sort(np.concatenate((starts, centers + 1))), np.sort(np.concatenate((centers, ends)))
    return tuple(np.concatenate(x) for x in zip(*found))


def _needed(places: list[int], least: int) -> list[int]:
    """The places without those that no run of ``least`` values holds unless it holds a remaining one too."""
    kept = places[:1]
    for place, following in zip(places[1:], places[2:]):
        if following - kept[-1] > least:
            kept.append(place)
    return kept + places[1:][-1:]


def _windows(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    factors, shifts = constants(FUNCTIONS, 6) | np.uint64(1), constants(FUNCTIONS, 7)
    for batch in batches:
        for part in slices(batch, "text"):
            words = Words(part.column("text"), lower=True)
            every = runs(words.hashes, SHINGLE)
            sizes = np.diff(words.bounds) - SHINGLE + 1
            long = np.flatnonzero(sizes >= least)
            starts = (words.bounds[long] + len(every) * np.arange(FUNCTIONS)[:, None]).ravel()
            values = np.concatenate([every * x for x in factors])
            left, center, right = compact_windows(values, starts, starts + np.tile(sizes[long], FUNCTIONS), least)
            owner = np.searchsorted(starts, center, "right") - 1
            first = starts[owner]
            keys = mix(values[center] + shifts[owner // max(1, len(long))]).view(np.int64)
            docs = part.column("doc").to_numpy()[np.tile(long, FUNCTIONS)[owner]]
            places = [pa.array(x - first, pa.int32()) for x in (left, center, right - 1)]
            yield pa.record_batch([pa.array(keys), pa.array(docs), *places], ["key", "doc", "left", "center", "right"])


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut texts to what their windows cover: a row for each stretch, with its first word's number in ``first``."""
    for batch in batches:
        for part in slices(batch, "text"):
            words = Words(part.column("text"), hashed=False)
            edges = np.diff(words.inside.view(np.int8), prepend=np.int8(0))
            starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
            bounds = np.searchsorted(starts, words.offsets)
            lists = part.column("windows")
            windows = lists.flatten()
            row = np.repeat(np.arange(len(lists)), np.asarray(pc.list_value_length(lists)))
            # Places are counted on from text to text, so that no window reaches into the next one.
            left, right = (bounds[row] + windows.field(x).to_numpy() for x in ("left", "right"))
            order = np.argsort(left, kind="stable")
            row, left, reach = row[order], left[order], np.maximum.accumulate(right[order])
            begins = np.flatnonzero(np.append(True, left[1:] > reach[:-1]))
            stops = np.append(begins[1:], len(row))
            cut = part.take(pa.array(row[begins]))
            bytes_ = zip(starts[left[begins]].tolist(), ends[reach[stops - 1] + SHINGLE - 1].tolist())
            changed = {
                "text": pa.array([words.data[a:b].tobytes().decode() for a, b in bytes_], pa.string()),
                "first": pa.array(left[begins] - bounds[row[begins]], pa.int32()),
                "windows": pa.ListArray.from_arrays(
                    pa.array(np.append(begins, len(row)), pa.int32()), windows.take(pa.array(order)), lists.type
                ),
            }
            yield pa.record_batch([changed.get(x.name, cut.column(x.name)) for x in cut.schema], schema=cut.schema)


class _Classes:
    """Sets of connected passages; a set is known by one of its numbers."""

    def __init__(self):
        self.parents: list[int] = []

    def new(self) -> int:
        self.parents.append(len(self.parents))
        return self.parents[-1]

    def find(self, x: int) -> int:
        while (parent := self.parents[x]) != x:
            self.parents[x] = x = self.parents[parent]
        return x

    def join(self, x: int, y: int) -> int:
        x, y = sorted((self.find(x), self.find(y)))
        self.parents[y] = x
        return x


class _Stretch:
    """A stretch of a document, from the word ``first`` on."""

    def __init__(self, doc: int, id_, first: int, shingles: np.ndarray, visits: bool):
        self.doc, self.id, self.first, self.shingles, self.visits = doc, id_, first, shingles, visits
        self.covered: list[tuple[int, int, int]] = []  # shingle ranges of the passages found, and their classes

    def class_at(self, place: int, classes: _Classes) -> int | None:
        """The class of the passages found around a place, which become one; None without any."""
        found = None
        for start, end, x in self.covered:
            if start <= place < end:
                found = classes.find(x) if found is None else classes.join(found, x)
        return found

    def cover(self, start: int, end: int, class_: int, classes: _Classes) -> None:
        same = [classes.find(x) == class_ for _, _, x in self.covered]
        if not any(y and a <= start and end <= b for y, (a, b, _) in zip(same, self.covered)):
            kept = [x for y, x in zip(same, self.covered) if not (y and start <= x[0] and x[1] <= end)]
            self.covered = [*kept, (start, end, class_)]


def _compare(group: pa.Table, least: int, percent: int) -> pa.Table:
    """Compare windows of equal key until all similar ones are connected.

    The group holds one block of a large hub, or all documents of several small ones.
    If there are visitors, only these are compared, with the others.
    """
    is_hub = pc.equal(group.column("doc"), group.column("hub"))
    visits = pc.not_equal(group.column("home"), group.column("block"))
    group = group.append_column("is_hub", is_hub).append_column("visits", visits)
    group = group.sort_by([("is_hub", "descending"), ("id", "ascending")]).combine_chunks()
    visited = pc.any(group.column("visits")).as_py()
    docs: list[_Stretch] = []
    classes = _Classes()
    known: dict[tuple[int, int], int] = {}  # classes that windows brought from their own block
    by_key: dict[int, list[tuple[int, int, int, int, int | None]]] = {}
    for batch in group.to_batches():
        for part in slices(batch, "text"):
            words = Words(part.column("text"), lower=True)
            homes = part.column("home").to_pylist()
            about = [part.column(x).to_pylist() for x in ("doc", "id", "first", "visits")]
            lists = part.column("windows")
            counts, values = pc.list_value_length(lists).to_pylist(), lists.flatten()
            windows = zip(*(values.field(x).to_pylist() for x in ("key", "left", "center", "right", "class")))
            for k, (doc, id_, first, visits) in enumerate(zip(*about)):
                own = runs(words.hashes[words.bounds[k] : words.bounds[k + 1]], SHINGLE)
                docs.append(_Stretch(doc, id_, first, own.copy(), visits))
                for key, left, center, right, brought in islice(windows, counts[k]):
                    if brought is not None:
                        name = (key if brought == WITH_HUB else homes[k], brought)
                        if name not in known:
                            known[name] = classes.new()
                        brought = known[name]
                    place = (len(docs) - 1, left - first, center - first, right - first, brought)
                    by_key.setdefault(key, []).append(place)
    rows = []
    for places in sorted(by_key.values(), key=lambda x: min(left - right for _, left, _, right, _ in x)):
        rows += _connected(docs, places, classes, visited, least, percent)
    found = list(zip(*rows)) or [()] * 6
    settled: dict[int, list[dict]] = {}
    apart: set[int] = set()
    if not visited and group.num_rows and group.column("blocks")[0].as_py() > 1:
        hubs = pc.sum(group.column("is_hub")).as_py()
        for key, places in by_key.items():
            hub = {docs[k].class_at(center, classes) for k, _, center, _, _ in places if k < hubs} - {None}
            for k, left, center, right, _ in places:
                own = docs[k].class_at(center, classes)
                own = classes.new() if own is None else own
                if k < hubs:
                    continue  # the hub meets all documents
                if own in hub:
                    own = WITH_HUB
                else:
                    apart.add(k)
                place = {"left": left, "center": center, "right": right}
                settled.setdefault(k, []).append(
                    {"key": key, "class": own} | {x: y + docs[k].first for x, y in place.items()}
                )
    kinds = [group.schema.field("id").type, pa.int32(), pa.int32()] * 2
    names = ["id", "start", "end", "copy_id", "copy_start", "copy_end"]
    passages = {x: pa.array([*values, *[None] * len(settled)], kind) for x, values, kind in zip(names, found, kinds)}
    passages["id"] = pa.array([*found[0], *[docs[k].id for k in settled]], kinds[0])
    others = group.select(["hub", "doc", "block", "blocks", "text", "first"])
    others = others.take(pa.array([*[None] * len(rows), *settled], pa.int64()))
    return pa.table(
        passages
        | {x: others.column(x) for x in others.column_names}
        | {"apart": pa.array([*[None] * len(rows), *[k in apart for k in settled]], pa.bool_())}
        | {"windows": pa.array([*[None] * len(rows), *settled.values()], _WINDOWS)}
    )


def _connected(
    docs: list[_Stretch], places: list[tuple], classes: _Classes, visited: bool, least: int, percent: int
) -> Iterator[tuple]:
    """Passages around places of one key; places that passages connect already are not compared."""
    own: list[int] = []
    windows: dict[tuple[int, int, int], list[int]] = {}  # a window has several places if its smallest value repeats
    of_doc: dict[int, list[int]] = {}
    for n, (k, left, center, right, brought) in enumerate(places):
        own.append(classes.new() if brought is None else brought)
        windows.setdefault((k, left, right), []).append(n)
        of_doc.setdefault(k, []).append(n)

    def renew(k: int) -> None:
        for n in of_doc[k]:
            if (found := docs[k].class_at(places[n][2], classes)) is not None:
                classes.join(own[n], found)

    for k in of_doc:
        renew(k)
    if len({classes.find(x) for x in own}) == 1:
        return
    spans = list(windows.items())
    cut = [docs[k].shingles[left : right + 1] for (k, left, right), _ in spans]
    alike = _alike(cut, [places[x[0]][2] - left if len(x) == 1 else None for (_, left, _), x in spans], least, percent)
    seen: set[int] = set()  # classes of the earlier places
    for n, ((k, left, right), mine) in enumerate(spans):
        doc = docs[k]
        seen = {classes.find(x) for x in seen} if len(seen) < 9 else seen
        if len({classes.find(own[x]) for x in mine} | seen) > 1 and n:
            for m in alike(n):
                (j, first, last), others = spans[m]
                other = docs[j]
                if other.doc == doc.doc or visited and doc.visits == other.visits:
                    continue
                if len({classes.find(own[x]) for x in (*mine, *others)}) == 1:
                    continue
                near, far = mine, others
                if len(near) + len(far) > 2:  # leave out places around which too little occurs in the other window
                    here = lambda x: _around(doc.shingles, (left, places[x][2], right), cut[m], percent)
                    there = lambda x: _around(other.shingles, (first, places[x][2], last), cut[n], percent)
                    near = [x for x in near if np.ptp(here(x)) >= least]
                    far = [x for x in far if np.ptp(there(x)) >= least]
                for x in near:
                    for y in far:
                        if classes.find(own[x]) == classes.find(own[y]):
                            continue
                        one, two = (left, places[x][2], right), (first, places[y][2], last)
                        passage = similar(doc.shingles, one, other.shingles, two, least, percent)
                        if passage:
                            a, b, c, d = passage
                            class_ = classes.join(own[x], own[y])
                            doc.cover(a, b, class_, classes)
                            other.cover(c, d, class_, classes)
                            renew(k)
                            renew(j)
                            a, b, c, d = a + doc.first, b + doc.first, c + other.first, d + other.first
                            yield doc.id, a, b + SHINGLE - 1, other.id, c, d + SHINGLE - 1
        seen |= {own[x] for x in mine}


def _alike(windows: list[np.ndarray], centers: list[int | None], least: int, percent: int) -> Callable[[int], list[int]]:
    """For the n-th window, the earlier ones with a passage around their center that may be similar to one in it.

    Windows without a center are only asked for enough shingles in common.
    """
    if len(windows) < 3:
        return lambda n: list(range(n))
    sizes = np.array([len(x) for x in windows])
    starts = np.cumsum(sizes) - sizes
    several = np.array([x is None for x in centers])
    middle = starts + np.array([x or 0 for x in centers])
    values, codes = np.unique(np.concatenate(windows), return_inverse=True)
    gains = np.full(len(values), -percent)
    # Each window's places from its center on, and up to it, alternate with the places between.
    ahead, behind = np.stack([middle, starts + sizes], 1).ravel(), np.stack([starts, middle + 1], 1).ravel()

    def earlier(n: int) -> list[int]:
        own = codes[starts[n] : starts[n] + sizes[n]]
        gains[own] = 100 - percent
        gain = gains[codes[: starts[n]]]
        gains[own] = -percent
        total, place, span = np.cumsum(gain), np.arange(len(gain)), len(gain) + 1
        last = np.maximum.reduceat(total * span + place, ahead[: 2 * n - 1])[::2] % span
        first = np.minimum.reduceat(np.append((total - gain) * span + place, 0), behind[: 2 * n])[::2] % span
        if several[n] or several[:n].any():
            common = np.add.reduceat(gain > 0, starts[:n], dtype=np.int64)
            enough = 100 * common >= percent * least
            return np.flatnonzero(enough & (several[:n] | (last - first + 1 >= least))).tolist()
        return np.flatnonzero(last - first + 1 >= least).tolist()

    return earlier


def similar(
    x: np.ndarray, in_x: tuple[int, int, int], y: np.ndarray, in_y: tuple[int, int, int], least: int, percent: int
) -> tuple[int, int, int, int] | None:
    """The widest similar passages around the shared shingle of two windows, as shingle ranges, or None."""
    a, b = _around(x, in_x, y[in_y[0] : in_y[2] + 1], percent)
    if b - a < least:
        return None
    c, d = _around(y, in_y, x[a:b], percent)
    if d - c < least:
        return None
    one, two = set(x[a:b].tolist()), set(y[c:d].tolist())
    common = len(one & two)
    return (a, b, c, d) if 100 * common >= percent * (len(one) + len(two) - common) else None


def _around(x: np.ndarray, window: tuple[int, int, int], others: np.ndarray, percent: int) -> tuple[int, int]:
    """How far the passage around the window's center reaches if ``percent`` of its shingles occur in the others."""
    left, center, right = window
    own, others = x[left : right + 1], np.sort(others)
    shared = others[np.minimum(np.searchsorted(others, own), len(others) - 1)] == own
    gain = np.where(shared, 100 - percent, -percent)
    at = center - left
    after = np.cumsum(gain[at:])
    ahead = np.cumsum(gain[at::-1])
    return center - int(len(ahead) - 1 - ahead[::-1].argmax()), center + int(len(after) - after[::-1].argmax())
