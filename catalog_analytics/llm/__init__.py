"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface (a DataFrame and column
names in, a DataFrame or column out); :mod:`catalog_analytics.llm.queries`
applies them to a folder of tables. Text columns may be null unless a docstring
says otherwise, and columns that an operator does not name never take part.
"""
