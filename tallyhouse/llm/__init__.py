"""Operators that turn a raw text corpus into training data for language models.

Every operator processes full texts without truncation and returns empty output for empty input. Extra columns are
ignored, or passed through by operators that return the documents, so they cannot collide with internal column names.
Each operator's docstring describes how it handles nulls, empty texts, ties and duplicate rows.

Nothing else in the library depends on this package.
"""
