"""Prepare a text corpus for training a language model.

The operators filter, deduplicate, mix and tokenize a table of documents with the columns
``doc_id`` and ``text``. Reports return their own schema and ignore extra input columns. Filters
preserve all input columns, regardless of their names. The rest of the library does not depend on
this package.
"""
