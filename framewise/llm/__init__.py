"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. Its operators share these conventions:

- They read only their documented columns, so other columns may have any name.
- Empty input produces an empty result, and null text is treated as an empty string.
- Texts are never truncated, so each text must fit in a task's memory.
- An id identifies one document, so rows with the same id are treated as duplicates.
"""
