"""Operators that prepare text for training language models.

Each operator takes and returns DataFrames. ``queries`` applies them to the tables of a data folder.
"""
