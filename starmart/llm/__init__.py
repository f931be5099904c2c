"""Preparing text corpora for language-model training.

Each module holds one operator on a DataFrame of documents: removing exact and
near copies, repeated lines and repeated passages, language and toxicity
scoring, benchmark decontamination, sharding, chat rendering and packing into
fixed-length sequences.  ``jobs`` applies each to the tables of a folder.
"""
