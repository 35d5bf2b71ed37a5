"""Operators that turn raw pages and documents into training data for language models.

- Cleaning: ``url_filter``, ``html_text``, ``language`` and ``quality``.
- Deduplication: ``exact_dedup``, ``line_dedup``, ``simhash`` and ``embedding_dedup``.
- Assembly: ``mixing``, ``tokenizing`` and ``packing``.

``queries`` applies each operator to a directory of tables. Nothing else in the library depends on
this package.
"""
