"""Operators that turn a raw text corpus into training data for language models.

Every operator reads text without truncation, treats null text as empty, ignores unrelated columns
and returns an empty result for empty input. Each docstring describes how ties, duplicate rows and
other nulls are handled. Nothing else in the library depends on this package.
"""
