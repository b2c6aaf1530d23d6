"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text``; pages have ``page_id``, ``url`` and
``html`` columns. Each operator selects only the columns it needs, so extra input columns never
collide with its own. Texts are never truncated, regardless of length.
"""
