"""Text corpus preprocessing for language model training: filter, deduplicate, tokenize and pack.

Operators take DataFrames; `jobs` applies them to the tables in a data directory. A documents table
has an integer `doc_id` and a string `text`. Words are delimited by ASCII whitespace.

Every operator processes texts of any length without truncation, returns empty output for empty
input, and either ignores extra columns or passes them through, regardless of their names.
"""
