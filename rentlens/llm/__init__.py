"""Operators that turn a raw document collection into language-model training data.

Each module holds one operator over DataFrames and the job that applies it to a
folder of tables. Documents are rows of (doc_id, text, ...); pages are rows of
(page_id, url, html).
"""
