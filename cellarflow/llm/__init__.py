"""Operators that turn crawled documents and pages into language-model training data."""
