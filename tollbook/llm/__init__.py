"""Text corpus preprocessing for language model training.

All operators read `doc_id` and `text` and follow these conventions:

- Null text is treated as an empty string, text is always read in full, and empty input produces
  an empty result.
- Row-level operators add their output columns, overwriting existing columns of the same name.
  They preserve every row, including duplicates and rows with a null id.
- Cross-document operators return a report keyed by `doc_id` and ignore all other columns. Rows
  with a null id cannot be referenced and are excluded. Their `drop_` variants return the retained
  rows with all original columns.

Nothing else in tollbook depends on this package.
"""
