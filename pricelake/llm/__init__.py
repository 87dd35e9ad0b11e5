"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own parameters; ``queries`` applies
them to a folder of tables.  Every operator selects the columns it needs
first, so further columns of the input, whatever their names, never clash
with its own.
"""
