"""Preparing text corpora for language-model training.

Each module is one operator over a DataFrame of texts, conversations or
vectors. Nothing else in the library depends on this subpackage.
"""
