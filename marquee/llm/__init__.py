"""Preparation of text corpora and embeddings for language-model training.

One module per operation, each a function from DataFrames to a DataFrame:
surrogates for personal data, learned-partition neighbour search, repeated
passages, reversible line de-duplication, lattice-hashed near duplicates,
sequence packing, fingerprint near duplicates, binary token files, source
mixing and a quality classifier. ``queries`` holds the jobs over a folder of
tables.
"""
