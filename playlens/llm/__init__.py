"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with ``doc_id`` (``bigint``) and ``text`` columns. Ids may be null or
duplicated: each input row is treated as a separate document. Nothing else in playlens depends on this package.
"""
