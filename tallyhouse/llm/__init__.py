"""Text preprocessing for language-model training: deduplication, filtering, scoring, tokenization and packing.

Operators take DataFrames, usually with ``doc_id`` and ``text`` columns. ``queries`` applies each operator to the
tables in an input directory. Nothing else in the library depends on this package.
"""
