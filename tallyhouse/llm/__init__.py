"""Text preprocessing for language model training: filtering, deduplication, redaction, tokenization and packing.

The operators take and return DataFrames; ``queries`` applies them to the tables in a folder. Document
tables have an integer ``doc_id`` column and a ``text`` column. Nothing else in the library imports this package.
"""
