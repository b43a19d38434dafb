"""Removal of line runs that an earlier document, or an earlier place, already has.

The corpus is a sequence of line ids with a break after every document. Its
suffixes are sorted line by line: once they are ranked by their first ``d``
lines, the ranks of a suffix and of the next one rank it by its first ``d + 1``
lines. A suffix that is alone with its rank repeats nothing and leaves. Sorting
stops at the number of lines that is always worth removing: suffixes of equal
rank are then the intervals of the suffix array whose common prefix is that long
or longer. All but the first suffix of an interval begin a later copy, and
copies that overlap or touch together cover the maximal repeated runs. Fewer
lines are worth removing if they hold many words, so the ranks on the way there
are used for these.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglark.operators.links import stored


def without_repeated_lines(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", run: int = 3, words: int = 50
) -> DataFrame:
    """The documents without the later copies of runs of ``run`` or more lines, or of ``words`` or more words.

    All columns and rows stay; the text column loses the copied lines, and
    ``n_lines_removed`` is added. The first copy by document id, then by place,
    remains. Blank lines are skipped when runs are compared and always stay.
    A line counts with all its characters. NULL and empty texts, and texts with
    fewer lines and words than that, are unchanged, and so are documents with a
    NULL id. Rows that repeat both id and text are one document.
    """
    name = F.xxhash64(F.col(text_column).cast("string"))
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    copied = _copied(texts, run, words).select(
        F.col("id").alias("_copied_id"), F.col("name").alias("_copied_name"), F.col("lines").alias("_copied_lines")
    )
    joined = documents.join(
        copied, (documents[id_column] == F.col("_copied_id")) & (name == F.col("_copied_name")), "left"
    )
    removed = F.when(F.col("_copied_lines").isNull(), F.lit(0)).otherwise(F.size("_copied_lines"))
    return joined.select(
        *[
            F.when(F.col("_copied_lines").isNull(), documents[c])
            .otherwise(_without(documents[c].cast("string"), F.col("_copied_lines")))
            .alias(c)
            if c == text_column
            else documents[c]
            for c in documents.columns
            if c != "n_lines_removed"
        ],
        removed.alias("n_lines_removed"),
    )


def _without(texts, lines):
    @F.arrow_udf("string")
    def drop(column: pa.Array, removed: pa.Array) -> pa.Array:
        kept = []
        for text, gone in zip(column.to_pylist(), removed.to_pylist()):
            if gone and text is not None:
                out = set(gone)
                text = "\n".join(x for k, x in enumerate(text.split("\n")) if k not in out)
            kept.append(text)
        return pa.array(kept, pa.string())

    return drop(texts, lines)


def _copied(texts: DataFrame, run: int, words: int) -> DataFrame:
    """Per document the numbers of the lines that belong to a later copy."""
    lines = (
        texts.filter("id IS NOT NULL")
        .select("id", F.xxhash64("text").alias("name"), F.posexplode(F.split("text", "\n")).alias("line", "words"))
        .filter(F.col("words").rlike(r"[^ \t\x0B\f\r]"))
        .select(
            "id",
            "name",
            "line",
            F.xxhash64("words").alias("first"),
            F.xxhash64(F.lit(1), "words").alias("second"),
            F.regexp_count("words", F.lit(r"[^ \t\x0B\f\r]+")).alias("n_words"),
        )
    )
    in_order = Window.partitionBy("id", "name").orderBy("line")
    enough = F.lit(run)  # how many lines from this one on are worth removing
    for depth in range(run - 1, 0, -1):
        enough = F.when(F.sum("n_words").over(in_order.rowsBetween(0, depth - 1)) >= words, depth).otherwise(enough)
    places = stored(
        lines.repartition("id", "name")
        .dropDuplicates(["id", "name", "line"])
        .select("id", "name", "line", "first", "second", F.row_number().over(in_order).alias("place"), enough.alias("enough"))
    )
    ranked = _ranked(places)
    covered = _later_copies(ranked, 1)
    for depth in range(2, run + 1):
        later = ranked.select("id", "name", (F.col("place") - 1).alias("place"), F.col("rank").alias("second"))
        ranked = _ranked(ranked.withColumnRenamed("rank", "first").join(later, ["id", "name", "place"]))
        covered = covered.union(_later_copies(ranked, depth))
    return (
        places.join(covered.distinct(), ["id", "name", "place"])
        .groupBy("id", "name")
        .agg(F.collect_list("line").alias("lines"))
    )


def _later_copies(ranked: DataFrame, depth: int) -> DataFrame:
    """Places in later copies of runs of ``depth`` lines, as far as so many lines are worth removing."""
    ranked = ranked.filter(F.col("enough") <= depth)
    earliest = ranked.groupBy("rank").agg(F.min(F.struct("id", "name", "place")).alias("earliest"))
    copies = ranked.join(earliest, "rank").filter(F.struct("id", "name", "place") != F.col("earliest"))
    lines = F.explode(F.sequence("place", F.col("place") + (depth - 1))).alias("place")
    first = F.struct("id", "name") == F.struct("earliest.id", "earliest.name")  # a copy may overlap the first one
    return (
        copies.select("id", "name", lines, F.when(first, F.col("earliest.place") + (depth - 1)).alias("kept"))
        .filter("kept IS NULL OR place > kept")
        .drop("kept")
    )


def _ranked(suffixes: DataFrame) -> DataFrame:
    """Rank suffixes by ``first`` and ``second``; those that are alone with their rank are left out.

    Ranks need not be dense: numbers that grow in sorted order are enough.
    """
    shared = suffixes.groupBy("first", "second").agg(F.count("*").alias("n")).filter("n > 1")
    ranks = shared.orderBy("first", "second").select("first", "second", F.monotonically_increasing_id().alias("rank"))
    return stored(suffixes.join(stored(ranks), ["first", "second"]).select("id", "name", "place", "enough", "rank"))
