"""Operators for preparing language-model training data.

Nothing else in the library imports this subpackage.  Each module holds one
operator as a function over DataFrames, and a job of ``(spark, data_dir)`` that
applies it to a whole table.
"""
