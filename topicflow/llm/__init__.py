"""Operators for preparing language-model training text, and the queries over them.

Each module holds one operator on DataFrames of documents, and a function of
``(spark, tables_dir)`` that applies it to the whole ``documents`` table.
"""
