"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. See the package's ``README.md`` for an overview
of the operators, and ``corpus`` for how they handle edge cases.
"""
