"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents or web pages;
:mod:`prepcast.llm.jobs` applies them to the tables of a data folder.
"""
