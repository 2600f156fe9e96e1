"""Operators that turn raw web text into training data for language models.

Each module holds one operator with a general interface, and a function of
``(spark, root)`` that applies it to the tables of one lake folder.
"""
