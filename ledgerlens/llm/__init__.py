"""Preparation of text corpora for language-model training.

Each module holds one operator, a function from DataFrames to a DataFrame, and a job
``(spark, base_dir)`` that applies it with production settings to a stored table.
Nothing else in the library depends on this package.
"""
