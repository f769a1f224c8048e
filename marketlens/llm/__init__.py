"""Operators that turn a raw text corpus into language-model training data.

Each module holds one operator over DataFrames; ``jobs`` applies them to a folder of tables.
"""
