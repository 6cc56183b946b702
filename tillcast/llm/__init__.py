"""Operators that turn crawled text into training data for language models.

Each operator takes and returns DataFrames; ``tillcast.llm.jobs`` applies them
to the tables of a data folder.
"""
