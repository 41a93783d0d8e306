"""Operators that prepare a text corpus for training language models.

Operators read ``doc_id`` (an integer) and ``text``, and document any other required columns. Reporting operators
ignore extra columns. Operators that filter or transform documents pass them through unchanged, regardless of name.
Empty input produces an empty result.

Nothing else in the library imports this package.
"""
