"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames: language identification,
quality scoring, removal of repeated lines, passages and near-duplicate
documents, benchmark decontamination, conversation building from quoted mail,
exact vector search, tokenization and token files.  ``queries`` applies them to
the tables of a folder.
"""
