"""Operators that prepare text corpora for training language models.

Each module holds one operator: a DataFrame goes in, a DataFrame comes out,
and the work runs in Spark tasks. ``jobs`` has one runnable job per operator
over a folder of tables.
"""
