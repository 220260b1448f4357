"""Preparation of text corpora and embeddings for model training.

Every operator takes DataFrames and returns a DataFrame. Documents carry
``doc_id`` and ``text``; other columns are ignored and never clash with an
operator's own. ``queries`` applies each operator to the tables of a folder.
"""
