"""LLM training data preparation: corpus filtering, deduplication, tokenization, packing and storage.

Nothing else in the library depends on this package. `jobs` applies each operator to a folder of tables.
"""
