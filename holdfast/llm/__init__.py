"""Preparation of text corpora for language-model training.

Every module is one operator on a DataFrame of documents; ``queries`` applies
each of them to the tables of a data folder.
"""
