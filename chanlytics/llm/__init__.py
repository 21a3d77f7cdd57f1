"""Operators that prepare text and vectors for model training.

Each module holds one operator with a general interface; ``jobs`` applies them
to the tables of a folder.  Nothing else in the library imports this package.
"""
