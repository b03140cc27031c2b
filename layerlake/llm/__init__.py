"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this package. All operators follow these conventions:

- Null text is treated as an empty string, and text is never truncated. Task memory scales with the
  longest text, not with the row count.
- An output column overwrites an input column of the same name. Other columns do not affect the
  result, regardless of their names.
- Empty input produces an empty result with the usual schema.
"""
