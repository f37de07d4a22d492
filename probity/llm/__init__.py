"""Operators that prepare text for training language models.

Each module holds one operator over tables of documents, pages or vectors; ``queries`` applies
them to the tables of a landing folder.
"""
