"""Text corpus preparation for language model training: filtering, deduplication, tokenization, packing and sharding.

The operators take a DataFrame of documents with the columns ``doc_id`` and ``text``. ``jobs`` applies each one to
the tables in an input directory. Nothing else in Holdfast depends on this package.
"""
