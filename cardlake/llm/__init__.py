"""Preparation of text corpora for language-model training: filters, deduplication, chats and token ids.

Operators take a DataFrame of documents with ``doc_id`` (an integer) and ``text``. Nothing else in
the library depends on this package.
"""
