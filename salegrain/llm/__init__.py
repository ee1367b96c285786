"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames (its own interface, parameters
and results) and a small job that applies it to the tables of a folder:
``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
Operators read only the columns they name, so other columns never matter.
"""
