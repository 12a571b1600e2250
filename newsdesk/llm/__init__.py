"""Operators that turn crawled pages and documents into training data for language models.

Each module holds one operator that works on any DataFrame with the columns it
names; ``queries`` applies the operators to the tables of a data folder.
Nothing outside this package imports it.
"""
