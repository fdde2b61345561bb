"""Operators that prepare text and vectors for training language models.

Each operator is a function from DataFrames to a DataFrame; :mod:`galley.llm.jobs`
holds one ready-made job per operator over a folder of tables.
"""
