"""Operators that turn a raw text corpus into training data.

The rest of the library does not depend on them. They take DataFrames with `doc_id` and `text`
columns, and some also require `source`. Extra columns are ignored or passed through unchanged,
regardless of name. `ringrank.llm.jobs` applies the operators to the tables in a data directory.
"""
