"""Preparing text corpora for training language models.

Each module holds one operator that takes DataFrames and returns a DataFrame
(or writes files and returns what they hold); ``corpus_queries`` applies them to
the corpus tables.  Nothing outside this subpackage depends on it.
"""
