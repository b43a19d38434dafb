"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames; ``queries`` applies them to the
stored tables. Nothing outside this package imports it.
"""
