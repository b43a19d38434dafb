"""The operators of this package applied to the stored tables.

Each function takes a session and the folder that holds the tables and returns
one row per document, vector, page or piece. Tokenizer vocabularies are read
from the folder in the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglark.llm import (
    byte_pairs,
    embedding_duplicates,
    language,
    main_text,
    near_duplicates,
    packing,
    quality_rules,
    repeated_lines,
    repeated_passages,
    secret_scan,
    token_alignment,
    url_filter,
)
from loglark.operators.links import small_batches, stored
from loglark.session import run_folder
from loglark.sources.tables import read_input

# Which pages are wanted: host, the beginning of the path, and the verdict.
ADDRESS_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
# Words that mark the host of a page without a rule as unwanted.
BLOCKED_WORDS = ["ads", "adult", "bets", "casino", "pills", "porn", "spam", "xxx"]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by near-equal text: five-word shingles, similarity 0.75 or more."""
    return near_duplicates.near_duplicates(read_input(spark, folder, "documents"))


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 or more words that several documents share."""
    return repeated_passages.repeated_passages(read_input(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from its text, its declared language and its source."""
    documents = read_input(spark, folder, "documents")
    model = language.fit(documents.select("text", F.col("lang").alias("language")))
    return language.identified(documents, model)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without later copies of runs of three or more lines, or of 50 or more words."""
    documents = read_input(spark, folder, "documents").select("doc_id", "text")
    return repeated_lines.without_repeated_lines(documents)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of equal label grouped by a cosine of 0.98 or more."""
    return embedding_duplicates.near_duplicate_vectors(read_input(spark, folder, "embeddings"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets: counts by kind, all spans, and a digest of those found by pattern."""
    documents = read_input(spark, folder, "documents")
    found = documents.select("doc_id", secret_scan.secret_spans(F.col("text")).alias("found"))
    base = F.filter("found", lambda x: x["kind"] != "entropy")
    count = lambda kind: F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in secret_scan.KINDS],
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"),
    )


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as tokens in training sequences of 2048."""
    return packing.packed(read_input(spark, folder, "documents"), vocabulary("word_bpe_49k.json"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, without menus, adverts and other page furniture."""
    pages = read_input(spark, folder, "pages")
    text = main_text.main_text(F.col("html"), main_text.fit(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document with digests of its ids and of the text they decode to."""
    path = vocabulary("byte_bpe_50k.json")
    documents = read_input(spark, folder, "documents")
    ids = documents.select("doc_id", byte_pairs.encoded(F.col("text"), path, spark).alias("ids"))
    both = ids.withColumn("decoded", byte_pairs.decoded(F.col("ids"), path, spark))
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality ledger of all documents with the verdicts of the base and the current policy."""
    rows = quality_rules.ledger(read_input(spark, folder, "documents"))
    passed = quality_rules.passes(F.col("failed"), "base")
    return rows.withColumn("base_failed", ~passed).withColumn(
        "kept", passed & quality_rules.passes(F.col("failed"), "v1")
    )


def page_address_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the address of every page is wanted, and by which rule."""
    rules = url_filter.save_rules(spark.createDataFrame(ADDRESS_RULES, "host string, path string, verdict string"))
    words = url_filter.save_words(spark.createDataFrame([(x,) for x in BLOCKED_WORDS], "word string"))
    pages = read_input(spark, folder, "pages")
    return pages.select("page_id", url_filter.judged(F.col("url"), rules, words).alias("found")).select("page_id", "found.*")


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How two public tokenizers cut every document: shared ends, links between their tokens, and how common these are."""
    documents = read_input(spark, folder, "documents")
    paths = vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")
    found = documents.select("doc_id", token_alignment.aligned(F.col("text"), *paths, spark).alias("found")).select(
        "doc_id",
        "found.n_a",
        "found.n_b",
        F.when(F.col("found.groups") != "", F.sha2("found.groups", 256)).otherwise("").alias("groups_sha256"),
        "found.links",
    )
    # The links are read twice, to count them in all documents and to score each document by these counts.
    path = f"{run_folder(spark, 'token-links')}/links"
    with small_batches(spark, 250):  # an alignment takes several times the room of its text
        found.write.parquet(path)
    found = spark.read.parquet(path)
    score = token_alignment.scored(F.col("links"), token_alignment.link_counts(found))
    links = F.size("links").cast("long")  # one for each group
    scored = stored(found.select("*", links.alias("n_links"), score.alias("score")).drop("links"))
    return scored.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "score.*", "groups_sha256")
