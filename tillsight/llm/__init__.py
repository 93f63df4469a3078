"""Operators that prepare text corpora for language-model training.

Every operator is a function from DataFrames to a DataFrame; ``queries`` applies each one to the
tables of a folder with production parameters.
"""
