"""Preparation of text corpora for language-model training.

Each module holds one operator with its own interface over any table that has
an id column and a text column; ``reports`` applies them to a folder of tables.
"""
