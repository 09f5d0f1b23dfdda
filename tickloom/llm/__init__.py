"""Text corpus preparation for language-model training: filtering, deduplication, redaction, mixing and packing.

Every operator takes DataFrames and the names of its input columns. Its docstring states how it handles nulls,
empty texts, ties and duplicate rows. Other columns are ignored or passed through regardless of their names, except
that a column with the same name as an output column is replaced. `queries` applies each operator to a folder of tables.
"""
