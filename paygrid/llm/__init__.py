"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator: a function from DataFrames to a DataFrame, and
a thin job that applies it to a folder of tables. Texts are handled whole; a
null text counts as an empty one. Nothing outside this subpackage imports it.
"""
