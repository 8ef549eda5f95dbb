"""Text corpus preprocessing for language model training: filtering, deduplication, search and encoding.

A *documents* DataFrame has an integer ``doc_id`` column and a string ``text`` column. Other columns are
never read, and an output column overwrites any input column of the same name. Each operator's docstring
describes how it handles nulls and duplicate rows. Empty input produces empty output.

Texts are never split for processing. A task holds a few megabytes of text in memory at a time, or a
single text if that is larger. Intermediate tables are written under ``spark.checkpoint.dir``, so state
survives executor loss. Run the operators inside `tallyloom.staging.staging_scope` to clean up those tables.
"""
