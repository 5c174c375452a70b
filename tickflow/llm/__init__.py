"""Operators that prepare text for the training of language models.

Nothing else in the library imports this subpackage. Every operator takes and
returns DataFrames; the functions named ``*_query`` read the standard tables
of one data folder and return one digest row per input row.
"""
