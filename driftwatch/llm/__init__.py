"""Operators that prepare large text corpora for language-model training.

Each module holds one operator with a general interface; ``jobs`` applies them
to a folder of tables with production parameters.
"""
