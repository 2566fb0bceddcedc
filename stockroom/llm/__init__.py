"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames (usually a table of documents) and returns a DataFrame, or is a
column expression over a text column.  ``jobs`` applies them to stored tables.
"""
