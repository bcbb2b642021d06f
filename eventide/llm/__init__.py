"""Operators that turn a raw text corpus into training data.

Each module holds one operator over a table of documents (``doc_id``, ``text``
and any further columns); ``jobs`` applies them to a folder of tables.
"""
