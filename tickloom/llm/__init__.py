"""Text corpus preparation for language-model training: cleaning, deduplication, scoring, mixing and sharding.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise,
they return one row per input row, so empty input produces empty output. Null text is treated as empty, and
text is never truncated. Other columns pass through unchanged regardless of their names, except that an
output column replaces an input column of the same name.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
"""
