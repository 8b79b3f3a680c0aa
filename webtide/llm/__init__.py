"""Preparing text corpora for language-model training.

Each module holds one operator on a documents table (``doc_id``, ``text``,
``lang``, ``source``) or an embeddings table; ``queries`` applies them to the
tables of a folder.
"""
