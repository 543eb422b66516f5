"""Operators for preparing language-model training data.

Each module holds one operator over a table of documents (``doc_id``, ``text``
and any further columns) and the job that applies it to a lake folder.
"""
