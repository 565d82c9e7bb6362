"""Preparation of text corpora: near-duplicates, safety and quality scores, tokens.

Each module holds one operator that takes and returns DataFrames; ``jobs`` applies them to
the tables of a data folder.
"""
