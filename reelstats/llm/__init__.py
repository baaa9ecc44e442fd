"""Operators for preparing text corpora for language-model training.

Each module holds one operator over a DataFrame of texts or pages; ``queries``
applies them with production settings to the tables of a data folder.
"""
