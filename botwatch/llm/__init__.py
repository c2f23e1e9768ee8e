"""Operators that prepare text corpora for training language models.

Each module holds one operator on Spark DataFrames; ``jobs`` applies them to a
folder of tables. The rest of the library doesn't use this package.
"""
