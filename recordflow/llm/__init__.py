"""Operators for preparing text and vectors for training language models.

Nothing else in the library imports this package; it may use the library's
general helpers.
"""
