"""Preparation of text corpora for training language models.

Rules that all operators of this subpackage share:

- A null text counts as an empty text, and texts are always read whole.
- Results hold the document id and the columns that the operator makes, so
  other columns of the input, whatever their names, neither clash nor matter.
- Repeated rows each get their own result row.  An empty table gives an empty
  result with the same columns.
"""
