"""Prepare a text corpus for language-model training: extract, filter, deduplicate and pack.

Nothing else in the library depends on this subpackage.
"""
