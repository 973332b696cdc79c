"""Operators that turn a web corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise, null
text is treated as empty, other columns pass through, and output columns overwrite input columns with
the same name. Nothing else in the library depends on this package.
"""
