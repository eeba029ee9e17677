"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames. Documents are rows with a ``doc_id`` and a ``text``;
the functions in :mod:`reelmart.llm.queries` apply each operator to a folder of Parquet tables.
Nothing else in the library depends on this package.
"""
