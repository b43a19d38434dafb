"""Typed views over raw event documents.

The raw table keeps whatever keys each document has. The later feed carries
``ip_address``; the older one carries ``agent``. A view extracts the fields
once per document and keeps the source text beside them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglark.functions.documents import event_fields, parse_event_time


def document_fields(raw: DataFrame, doc_col: str = "raw_log", keep: tuple[str, ...] = ()) -> DataFrame:
    """Every document's fields as columns, with the event time parsed.

    Columns: ``agent, ip_address, datetime_iso8601 (TIMESTAMP_NTZ),
    datetime_text, user_event, user_login`` plus ``doc_col`` and ``keep``.
    """
    parsed = raw.select(*keep, F.col(doc_col), event_fields(F.col(doc_col), prefix="_f_"))
    return parsed.select(
        *keep,
        F.col("_f_agent").alias("agent"),
        F.col("_f_ip_address").alias("ip_address"),
        parse_event_time(F.col("_f_datetime_iso8601")).alias("datetime_iso8601"),
        F.col("_f_datetime_iso8601").alias("datetime_text"),
        F.col("_f_user_event").alias("user_event"),
        F.col("_f_user_login").alias("user_login"),
        F.col(doc_col),
    )


def raw_logs_view(raw: DataFrame, doc_col: str = "raw_log") -> DataFrame:
    """Later-feed documents (non-null ``ip_address``) with fields as columns.

    Older-feed rows are hidden; repeated documents stay repeated.
    """
    return (
        document_fields(raw, doc_col)
        .where(F.col("ip_address").isNotNull())
        .select("ip_address", "datetime_iso8601", "user_event", "user_login", F.col(doc_col).alias("raw_log"))
    )


def first_feed_view(raw: DataFrame, doc_col: str = "raw_log") -> DataFrame:
    """Older-feed documents (non-null ``agent``) with fields as columns."""
    return (
        document_fields(raw, doc_col)
        .where(F.col("agent").isNotNull())
        .select("agent", "datetime_iso8601", "user_event", "user_login", F.col(doc_col).alias("raw_log"))
    )


def logs_view(
    raw: DataFrame,
    fields: Sequence[str],
    names: Sequence[str] | None = None,
    require: str | None = None,
    time_fields: Sequence[str] = ("datetime_iso8601",),
    doc_col: str = "raw_log",
) -> DataFrame:
    """A view of any document fields as columns beside the document.

    ``fields`` are document keys (one ``json_tuple`` parse per document);
    ``names`` optionally renames them; ``require`` keeps only documents
    where that key has a non-null value; keys in ``time_fields`` are read as
    zone-less event times. Views can be redefined by calling this again
    with other fields.
    """
    names = list(names or fields)
    if len(names) != len(fields):
        raise ValueError("names must match fields one to one")
    keys = list(dict.fromkeys([*fields, *([require] if require else [])]))
    parsed = raw.select(F.col(doc_col), F.json_tuple(F.col(doc_col), *keys).alias(*[f"_v{i}" for i in range(len(keys))]))
    if require:
        parsed = parsed.where(F.col(f"_v{keys.index(require)}").isNotNull())
    columns = []
    for key, name in zip(fields, names):
        value = F.col(f"_v{keys.index(key)}")
        columns.append((parse_event_time(value) if key in time_fields else value).alias(name))
    return parsed.select(*columns, F.col(doc_col))


def search_documents(raw: DataFrame, fragment: str, doc_col: str = "raw_log") -> DataFrame:
    """Documents whose stored text contains ``fragment`` (case-sensitive)."""
    return raw.where(F.col(doc_col).contains(fragment))


def search_gamers(view: DataFrame, fragment: str) -> DataFrame:
    """View rows whose handle contains ``fragment``, ignoring case."""
    return view.where(F.lower(F.col("user_login")).contains(fragment.lower()))
