"""Preparing text for language-model training: cleaning, deduplication, mixing, packing.

Each module holds one operator over DataFrames. :mod:`thermline.llm.queries`
applies them to the tables of a data folder with production parameters. Nothing
else in the library depends on this subpackage.
"""
