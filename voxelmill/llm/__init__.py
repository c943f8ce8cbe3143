"""Operators that turn a corpus of documents into language-model training data.

Every operator takes and returns DataFrames and reads only the columns it is
told to; other columns of the input are never touched, so they may hold nulls
or bear any name.  ``jobs`` binds the operators to a folder of Parquet tables.
"""
