"""Preparation of text corpora for training language models.

Each module holds one operator that takes and returns DataFrames; ``jobs`` applies
them to the ``documents`` and ``pages`` tables of a folder.
"""
