"""Operators that turn a raw text corpus into training data: filtering, deduplication, scoring and packing.

This package uses the library's shared helpers. Nothing else in the library depends on it.
"""
