"""Text operators for building training corpora: extraction, filtering, deduplication, tokens and archives.

Every module holds one operator that takes and returns DataFrames;
``queries`` applies each to the tables of a data folder.
"""
