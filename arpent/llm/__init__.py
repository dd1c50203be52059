"""Operators that prepare a text corpus for training a language model.

Text operators take a DataFrame with ``doc_id`` and ``text``; vector operators take one with ``vec_id`` and
``embedding``. Each operator reads only its documented columns, so other columns may have any name. Empty input
produces an empty result. Nothing else in the library depends on this package.
"""
