"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface; ``queries`` applies
them to whole tables.  Nothing else in the library imports this subpackage.
"""
