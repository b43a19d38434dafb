"""Language identification from text, declared language, address and host.

The evidence is combined by Bayes' rule: for every language the likelihood of
the text, of the language that the markup declares and of the suffix of the
address are multiplied with the prior of the host. Host priors come from the
languages that the texts alone suggest, counted by host, and are smoothed by
the counts of the suffix and of the whole corpus, so a host with few pages
follows its surroundings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglark.operators.links import stored
from loglark.llm.words import Words, slices

BUCKETS = 1 << 16
SAMPLE = 1000  # labelled rows per language that the text model is fitted on
ENOUGH = 10  # labelled rows that make a language known, however large the others are
WEIGHT = 60.0  # a text counts as at most this many independent letter triples
TRUST = 0.9  # probability that a declared language or an address suffix is right
SMOOTHING = 20.0  # pages that a host's surroundings count for

# Country suffixes of addresses in which one language prevails.
SUFFIXES = {"de": "de", "at": "de", "fr": "fr", "es": "es", "mx": "es", "ar": "es", "uk": "en", "us": "en", "au": "en"}


class TextModel:
    """Letter-triple model of several languages, small enough to be sent to every task."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        total = counts.sum(1, keepdims=True)
        self.scores = np.log((counts + 0.1) / (total + 0.1 * BUCKETS)).astype(np.float32)

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Mean log-likelihood per letter triple and language, and the number of triples."""
        triples, starts, sizes = _triples(texts)
        sums = np.stack([np.add.reduceat(x[triples], starts, dtype=np.float64) for x in self.scores], axis=1)
        return np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], 0.0), sizes


def _triples(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of the letter triple at each byte, where texts start, and how many triples they have."""
    words = Words(texts, lower=True, hashed=False)
    letters = words.inside & ((words.data >= 0x80) | ((words.data >= 0x61) & (words.data <= 0x7A)))
    data = np.full(len(letters) + 2, 0x20, dtype=np.uint32)
    data[:-2][letters] = words.data[letters]
    triples = data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA6B) + data[2:] * np.uint32(0xC2B2AE35)
    triples >>= np.uint32(16)
    begins = words.offsets[:-1]
    return triples, begins, np.where(np.add.reduceat(letters, begins, dtype=np.int64) > 0, np.diff(words.offsets), 0)


def fit(labelled: DataFrame, sample: int = SAMPLE) -> TextModel:
    """Fit the text model on rows of ``text`` and ``language``.

    About ``sample`` rows of each language are used, chosen by a hash of the
    text, so the fit costs the same for any corpus. A language is left out as
    noise only if it has fewer than ``ENOUGH`` rows and also less than a
    hundredth of the rows of the largest.
    """
    labelled = labelled.filter("text IS NOT NULL AND language IS NOT NULL")
    sizes = {r["language"]: r["n"] for r in labelled.groupBy("language").agg(F.count("*").alias("n")).collect()}
    languages = sorted(x for x, n in sizes.items() if n >= ENOUGH or 100 * n >= max(sizes.values()))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, sample / sizes[k]))]) if languages else None
    counts = np.zeros((len(languages), BUCKETS))
    if languages:
        chosen = labelled.filter(
            F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < F.try_element_at(share, F.col("language")) * 1_000_003
        )
        found = chosen.mapInArrow(_counted, "language string, triple int, n long")
        for row in found.groupBy("language", "triple").agg(F.sum("n").alias("n")).toPandas().itertuples(index=False):
            counts[languages.index(row.language), row.triple] = row.n
    return TextModel(languages, counts)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = np.array(batch.column("language").to_pylist(), dtype=object)
        for language in set(languages):
            for part in slices(batch.take(pa.array(np.flatnonzero(languages == language))), "text"):
                triples, _, _ = _triples(part.column("text"))
                found, n = np.unique(triples, return_counts=True)
                yield pa.record_batch(
                    {
                        "language": pa.array([language] * len(found), pa.string()),
                        "triple": pa.array(found, pa.int32()),
                        "n": pa.array(n, pa.int64()),
                    }
                )


def identified(
    documents: DataFrame,
    model: TextModel,
    id_column: str = "doc_id",
    text_column: str = "text",
    declared_column: str = "lang",
    host_column: str = "source",
) -> DataFrame:
    """The most probable language of every document.

    Returns one row per document: the id, ``language``, ``probability``,
    ``text_language`` (by the text alone) and ``kept``. A document is rejected,
    with the language ``und``, if it has no letters, or if its text is less
    likely in every known language than letters drawn at random. Such a text is
    kept, with its declared language, if the model does not know that language
    and so cannot judge it; a model without any language rejects only texts
    without letters. Declared languages are compared by their first part (``en``
    for ``en-GB``). A missing or unknown declaration, host or suffix is no
    evidence. Rows that repeat an id are judged each. Other columns are ignored.
    """
    languages = model.languages
    declared = F.lower(F.regexp_extract(F.col(declared_column).cast("string"), r"^\w+", 0))
    if not languages:
        lettered = F.coalesce(F.col(text_column).cast("string").rlike(r"[A-Za-z]|[^\x00-\x7F]"), F.lit(False))
        stated = lettered & F.coalesce(declared != "", F.lit(False))
        return documents.select(
            id_column,
            F.when(stated, declared).otherwise("und").alias("language"),
            F.when(stated, TRUST).otherwise(0.0).alias("probability"),
            F.lit("und").alias("text_language"),
            lettered.alias("kept"),
        )
    host = F.lower(F.regexp_extract(F.col(host_column).cast("string"), r"^(?:\w+://)?([^/:?#]+)", 1))
    scored = stored(
        documents.select(
            F.col(id_column).alias("id"),
            declared.alias("declared"),
            host.alias("host"),
            F.regexp_extract(host, r"\.([a-z]+)$", 1).alias("suffix"),
            _scores(F.col(text_column).cast("string"), model).alias("text"),
        ).withColumn("text_best", _best(F.col("text.means"), languages))
    )
    readable = F.array_max("text.means") > -float(np.log(BUCKETS))
    scored = scored.withColumn("readable", (F.col("text.triples") > 0) & readable)
    priors = _host_priors(scored, languages)
    known = F.create_map(*[F.lit(x) for pair in SUFFIXES.items() for x in pair])
    by_suffix = F.try_element_at(known, F.col("suffix"))
    weight = F.least(F.col("text.triples").cast("double"), F.lit(WEIGHT))
    evidence = F.array(
        *[
            F.col("text.means")[k] * weight
            + _told(F.col("declared"), language, languages)
            + _told(by_suffix, language, languages)
            + F.log(F.coalesce(F.col("prior")[k], F.lit(1.0)))
            for k, language in enumerate(languages)
        ]
    )
    fused = scored.join(priors, ["host", "suffix"], "left").withColumn("evidence", evidence)
    top = F.array_max("evidence")
    total = F.aggregate("evidence", F.lit(0.0), lambda sum_, x: sum_ + F.exp(x - top))
    judged = {re.match(r"\w*", x.lower())[0] for x in languages}
    unjudged = (F.col("text.triples") > 0) & (F.col("declared") != "") & ~F.col("declared").isin(*judged)
    unjudged = F.coalesce(unjudged, F.lit(False))
    best = F.when(F.col("readable"), _best(F.col("evidence"), languages)).when(unjudged, F.col("declared"))
    return fused.select(
        F.col("id").alias(id_column),
        best.otherwise("und").alias("language"),
        F.when(F.col("readable"), 1 / total).when(unjudged, TRUST).otherwise(0.0).alias("probability"),
        F.when(F.col("readable"), F.col("text_best")).otherwise("und").alias("text_language"),
        (F.col("readable") | unjudged).alias("kept"),
    )


def _best(scores: Column, languages: list[str]) -> Column:
    return F.array(*map(F.lit, languages))[F.array_position(scores, F.array_max(scores)).cast("int") - 1]


def _told(value: Column, language: str, languages: list[str]) -> Column:
    """Log-likelihood of a stated language; nothing if it is missing or not one of the known ones."""
    wrong = (1 - TRUST) / max(1, len(languages) - 1)
    stated = F.when(value == language, float(np.log(TRUST))).when(value.isin(languages), float(np.log(wrong)))
    return F.coalesce(stated, F.lit(0.0))


def _scores(texts: Column, model: TextModel) -> Column:
    @F.arrow_udf("struct<means:array<double>,triples:long>")
    def score(column: pa.Array) -> pa.Array:
        means, sizes = [np.zeros((0, len(model.languages)))], [np.zeros(0, dtype=np.int64)]
        for part in slices(pa.record_batch({"text": column}), "text"):
            a, b = model.score(part.column(0))
            means.append(a)
            sizes.append(b)
        flat = np.concatenate(means)
        starts = pa.array(np.arange(len(flat) + 1, dtype=np.int32) * flat.shape[1])
        lists = pa.ListArray.from_arrays(starts, pa.array(flat.ravel()))
        return pa.StructArray.from_arrays([lists, pa.array(np.concatenate(sizes))], names=["means", "triples"])

    return score(texts)


def _host_priors(scored: DataFrame, languages: list[str]) -> DataFrame:
    """Smoothed share of each language by host: host within suffix within corpus."""
    counts = [F.sum((F.col("text_best") == x).cast("double")).alias(f"n{k}") for k, x in enumerate(languages)]
    hosts = stored(scored.filter("readable").groupBy("host", "suffix").agg(*counts))
    names = [f"n{k}" for k in range(len(languages))]
    suffixes = hosts.groupBy("suffix").agg(*[F.sum(x).alias(f"s{x}") for x in names])
    corpus = hosts.agg(*[F.sum(x) for x in names]).first()
    total = sum(x or 0.0 for x in corpus)
    overall = [((x or 0.0) + 1) / (total + len(names)) for x in corpus]
    in_suffix = sum((F.col(f"s{x}") for x in names[1:]), F.col(f"s{names[0]}"))
    in_host = sum((F.col(x) for x in names[1:]), F.col(names[0]))
    prior = []
    for x, share in zip(names, overall):
        wider = (F.col(f"s{x}") + SMOOTHING * share) / (in_suffix + SMOOTHING)
        prior.append((F.col(x) + SMOOTHING * wider) / (in_host + SMOOTHING))
    return hosts.join(suffixes, "suffix").select("host", "suffix", F.array(*prior).alias("prior"))
