"""Operators for preparing language-model training text: scoring, tokenizing,
deduplicating, searching and mixing document tables."""
