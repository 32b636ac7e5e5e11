"""Prepare text corpora for language model training: filtering, deduplication, mixing and tokenisation.

The operators take a DataFrame of documents with an integer `doc_id` column and a `text` column. Nothing else in
the library depends on this package.
"""
