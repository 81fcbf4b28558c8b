"""Operators that prepare text corpora for language-model training.

Every module holds one operator with a general interface (columns or
DataFrames in and out) and one job over a folder of tables that applies it
to its whole table.
"""
