"""Operators that prepare text corpora and vectors for training language models.

Each module holds one operator with a general interface; ``queries`` applies
them to the tables ``documents``, ``pages`` and ``embeddings`` of a data folder.
"""
