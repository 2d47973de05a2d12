"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this subpackage. All operators handle edge cases consistently:

- Empty input produces an empty result with the usual schema.
- Extra input columns do not affect an operator. If a pass-through column has the same name as an output column,
  it is overwritten.
- Texts are read in full. A task holds a bounded amount of text in memory, or a single text if it exceeds that bound.

Each operator documents how it handles nulls, ties and duplicate rows.
"""
