"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames of documents; ``jobs`` applies
them to the tables of a snapshot folder.
"""
