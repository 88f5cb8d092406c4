"""Preparing text corpora for language-model training: cleaning, deduplication, labelling and encoding.

Each module is one operator on a table of documents (``doc_id``, ``text``) or
of web pages; ``jobs`` holds one entry point per operator over a data folder.
"""
