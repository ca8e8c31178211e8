"""Operators that prepare text corpora for training language models.

Each module holds one operator over Spark DataFrames; ``queries`` applies them
to the landed text tables. Nothing outside this subpackage imports it.
"""
