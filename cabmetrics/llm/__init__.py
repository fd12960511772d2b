"""Operators that prepare text for training language models.

Each operator takes and returns DataFrames; :mod:`cabmetrics.llm.queries`
applies them to the tables of a data folder.
"""
