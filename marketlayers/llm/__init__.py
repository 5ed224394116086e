"""Preparing text, page and vector collections for training language models.

Each module holds one operator with its own interface; ``queries`` applies them to a folder of
tables. Nothing else in the library depends on this package.
"""
