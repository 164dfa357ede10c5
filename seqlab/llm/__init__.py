"""Operators that prepare text for training language models.

Each module holds one operator over Spark DataFrames; ``queries`` applies them
to a folder of corpus tables.  Nothing outside this subpackage imports it.
"""
