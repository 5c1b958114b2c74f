"""Operators that turn raw text into training data for language models. The rest of the library does not use them.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Unless an operator documents otherwise:

- it returns one row per input row, so duplicates are preserved and empty input produces empty output;
- null text is treated as an empty string, invalid UTF-8 is replaced with U+FFFD, and long text is not truncated;
- a null ``doc_id`` is passed through like any other value;
- other columns are unchanged, except that an output column overwrites an input column of the same name.
"""
