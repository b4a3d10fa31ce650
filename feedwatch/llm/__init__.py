"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames of documents, pages or
conversations; ``jobs`` applies them to whole tables.
"""
