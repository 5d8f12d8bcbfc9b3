"""Operators that turn a table of documents into training data for language models.

Each reads a `text` column; cross-document operators also read an integer `doc_id`.
Other columns are ignored or passed through. An output column replaces any with the same name.
"""
