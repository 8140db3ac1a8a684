"""Prepare a text corpus for training a language model.

The operators take DataFrames of documents, with an integer ``doc_id`` and a string ``text``.
Nothing else in the library depends on this package.
"""
