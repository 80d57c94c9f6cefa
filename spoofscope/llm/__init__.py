"""Operators that turn crawled text into training data for language models.

Each module holds one operator that takes and returns DataFrames;
:mod:`spoofscope.llm.queries` applies them to the tables of a corpus folder.
"""
