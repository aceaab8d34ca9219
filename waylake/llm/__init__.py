"""Operators that turn a table of raw documents into training data for a language model.

All operators handle edge cases the same way, unless their own docstring says otherwise:

- Null text is treated as an empty string, and long texts are never truncated.
- A null id is valid and ranks after non-null ids when breaking ties.
- Rows with the same id and text are duplicates of one document. Rows with the same id but
  different text are different documents.
- An empty input produces an empty result with the usual schema.
- Other columns may have any name. A column with the same name as an output column is overwritten.
"""
