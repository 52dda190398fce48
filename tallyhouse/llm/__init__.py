"""Operators that turn a raw text corpus into training data for language models.

Embedding operators take ``vec_id`` and ``embedding`` and document their own contracts. Text operators take a
DataFrame with ``doc_id`` (long) and ``text`` (string) and share the following contract:

* Null text is treated as empty, and invalid UTF-8 is replaced with U+FFFD. Text is never truncated.
* Ids may be duplicated or null. Null ids sort first, and rows with the same id and text get the same result.
* Per-document results have one row per input row, so empty input produces empty output.
* Other columns are never read. Filters and rewrites pass them through unchanged, regardless of their names.

Nothing else in the library imports this package.
"""
