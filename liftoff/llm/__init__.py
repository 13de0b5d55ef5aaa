"""Corpus operators for preparing language-model training text.

Nothing else in the package imports this subpackage; it can be left out.
"""
