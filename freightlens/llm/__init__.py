"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents (or chat messages) and the
``(spark, folder)`` job that applies it to the whole table.
"""
