"""Operators that prepare text for training language models.

Each operator takes and returns DataFrames. Documents have the columns ``doc_id`` (an integer) and
``text``. Unless an operator documents otherwise:

- null text is treated as empty, and texts are never truncated;
- rows are not deduplicated, so duplicate rows or ids produce duplicate results, and null ids are preserved;
- other columns pass through, except that an output column overwrites an input column of the same name;
- empty input produces an empty result.
"""
