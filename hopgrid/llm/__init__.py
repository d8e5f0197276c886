"""Operators that prepare text, chat and vector data for training language models.

Each module holds one operator on DataFrames; ``queries`` applies them to a
folder of tables.  Nothing else in the package depends on this one.
"""
