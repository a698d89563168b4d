"""Operators that prepare text corpora for language-model training.

Each module holds one operator over plain DataFrames, next to the job that runs it over a folder of
stored tables: personal data, chat formatting, vector and fingerprint near-duplicates, exact vector
search, n-gram scoring, quality classification, packing, secret scanning and piece sampling.
"""
