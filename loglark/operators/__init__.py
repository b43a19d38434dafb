"""DataFrame-to-DataFrame operators: views, range join, enrichment, merge, ordered analytics."""
