"""Operators that prepare text corpora for training language models.

Each module holds one operator. They share ``text``, which views the texts of an Arrow batch as
one run of bytes and words, and ``queries``, which applies them to a folder of tables.
"""
