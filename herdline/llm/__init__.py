"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames of documents or conversations,
plus a thin job of (spark, data_dir) that applies it to the stored tables.
"""
