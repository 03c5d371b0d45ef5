"""Operators that prepare a text corpus for training language models.

They use the library's shared helpers, but nothing else in the library depends on them.
"""
