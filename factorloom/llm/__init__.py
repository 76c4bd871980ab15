"""Text corpus preprocessing for language-model training.

Operators take ``docs``, a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless
documented otherwise, they preserve all input rows and columns and append their output columns.
All operators follow these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Duplicate rows are preserved and get identical results.
- An output column overwrites an input column of the same name. No other column names are reserved.
- An empty input produces an empty DataFrame with the usual output schema.

Nothing else in the library depends on this package.
"""
