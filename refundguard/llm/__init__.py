"""Preparing text corpora for language-model training.

Each module holds one operator over a ``documents`` table (``doc_id, text,
lang, source, n_chars``), or over web ``pages``, and a thin query that applies
it to a folder of tables.
"""
