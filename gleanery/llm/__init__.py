"""Operators that turn a web crawl into training data for language models.

Each operator takes and returns DataFrames. `queries` applies them to the tables in a directory.
Nothing else in the library depends on this package.
"""
