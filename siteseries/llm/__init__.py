"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface over DataFrames, and a
job ``(spark, data_dir)`` that applies it to a whole table of a data folder.
Nothing outside this package imports it.
"""
