"""Preparing text corpora for language-model training.

Each module holds one operation on a table of documents; ``jobs`` applies them to
whole tables.
"""
