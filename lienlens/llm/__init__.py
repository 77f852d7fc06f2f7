"""Operators that prepare training text: deduplication, cleaning, scoring, redaction and mixing."""
