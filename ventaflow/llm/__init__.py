"""Operators for preparing large text corpora as training data.

Each module holds one operator with its own general interface; ``queries``
applies them to the standard tables (documents, labels, pages, embeddings).
Nothing else in the library imports this package.
"""
