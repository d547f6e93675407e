"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames and returns a DataFrame; :mod:`plumeline.llm.queries`
applies them to a folder of tables. Nothing outside this package depends on it.
"""
