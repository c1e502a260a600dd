"""Operators that turn a table of web documents into training data for language models.

Every operator takes and returns DataFrames; :mod:`pricefold.llm.queries` applies them
to the stored tables ``documents``, ``labels`` and ``pages``.
"""
