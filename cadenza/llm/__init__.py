"""Operators for preparing text corpora: tokens, quality, language, duplicates, mixing.

Each module holds one operator on DataFrames; ``queries`` applies them to the
tables of a folder.
"""
