"""Preparation of language-model training data: filters, deduplication, tokens, shards and search.

Each module holds one operator on DataFrames; ``queries`` applies them to a
folder of tables. Nothing else in the library imports this subpackage.
"""
