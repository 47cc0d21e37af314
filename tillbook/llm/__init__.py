"""Operators that turn a large text corpus into training data for language models.

Each module takes and returns DataFrames. ``queries`` applies them to a directory of tables.

Unless documented otherwise, operators handle edge cases as follows:

- Null text is treated as an empty string.
- An id identifies one document. Rows are deduplicated by id, keeping the lexicographically greatest text.
- Rows with a null id are dropped, since results cannot reference them.
- Extra columns are ignored, regardless of their names.
- Empty input produces an empty result with the usual schema.
- Texts are always processed whole. Task memory scales with the longest text, never with the size of a group of rows.
"""
