"""Operators that prepare documents, pages and embeddings for training language models.

Each module holds one operator with its own general interface;
``queries`` applies them to the shared tables of one folder. Nothing else
in the library imports this package.
"""
