"""Operators that prepare text, page and embedding tables for language-model training.

Nothing else in the library imports this subpackage.
"""
