"""Operators that turn a corpus of documents into training data for language models.

Each module holds one operator with its own general interface; ``jobs`` applies them to a
folder of tables.  Nothing else in the package imports this subpackage.
"""
