"""Preparing text, page and vector corpora for model training.

Each module holds one operator over DataFrames; ``queries`` applies them to
the tables of a source folder.
"""
