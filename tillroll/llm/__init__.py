"""Operators that prepare text corpora for training language models.

Each module holds one operator, a function from DataFrames to DataFrames, and
a ready job taking ``(spark, folder)`` that applies it to the tables of a
folder.  No other part of the library imports this subpackage.
"""
