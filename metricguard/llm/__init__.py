"""Preparing text corpora for training language models: one module per
operation, each with the DataFrame operator first and, at its end, a job of
``(spark, tables_dir)`` that applies it to a whole table.

Operators read only the columns they name, so other columns of the input may
have any name and type.
"""
