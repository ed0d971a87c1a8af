"""Operators for preparing text corpora that train language models.

Each module holds one operator: a function from DataFrames to a DataFrame.
Texts travel to Python tasks as Arrow batches and are handled there as flat
byte or code-point arrays, a few megabytes at a time, so memory does not grow
with the number of rows of a partition.
"""
