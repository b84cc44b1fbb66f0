"""Text count and search operators; ``skylattice.functions.text`` defines tokens and words.

Operators require a ``line`` column. Book-level operators also use ``book_id`` and ``line_no``.
"""
