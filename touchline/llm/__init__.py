"""Preparation of text corpora for language-model training.

Every module holds one operator over a table of documents or conversations.
Functions taking ``(spark, folder)`` run an operator over a whole stored table.
"""
