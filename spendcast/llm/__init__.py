"""Operators that prepare text corpora for training language models.

Every operator is a DataFrame-to-DataFrame function in a module of its own;
``spendcast.llm.queries`` applies them to a folder of tables.
"""
