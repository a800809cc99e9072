"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. ``queries`` applies each operator to the
tables in an input directory.

Document operators share the same contract. They read ``doc_id`` and ``text``, and treat null text
as an empty string. Null and duplicate IDs are passed through, so the output has one row per input
row, and empty input produces empty output. Columns added by an operator overwrite any input
columns with the same names.
"""
