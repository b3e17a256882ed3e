"""Operators for preparing language-model training data: extraction, filtering, joining, mixing and encoding.

Operators whose tasks run Python send this package to the executors themselves.
"""
