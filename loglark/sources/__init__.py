"""Inputs and loads: input tables, landed files, raw and typed lineage loads, the load log."""
