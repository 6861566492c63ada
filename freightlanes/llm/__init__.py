"""Operators for preparing language-model training data: near-duplicate
removal, quality and toxicity scores, secret scans, conversation formatting,
source mixing, sharding, packing and vector search.

Every operator takes and returns DataFrames.  ``queries`` applies each of them
to a dataset folder.  Nothing else in the library imports this package.
"""
