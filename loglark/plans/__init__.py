"""Queries over a folder of Parquet input tables, each ``fn(spark, folder)``.

* ``documents``: views of the raw documents, searches, counts, dedupe,
  address health.
* ``enrichment``: the enriched table and reports on it, address lookups,
  dropped events, clock changes, stale places, range overlaps.
* ``tables``: merge, new-row preview, delete, backup, probe round-trip.
* ``files``: loads of landed files, in-place scans, schema checks, layer
  reconciliation, duplicate and late-arrival reports.
* ``curated``: sessions, buckets, quantiles, country moves, profiles,
  retention.
* ``monitoring``: task run history, failure streaks, query-log search,
  data-quality checks.
* ``pipeline``: one incremental load-then-merge pass with a run log.

Each module also holds SQL constants (DuckDB dialect) stating what its
queries return; the tests run them against the same tables.
"""
