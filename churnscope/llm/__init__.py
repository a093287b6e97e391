"""Operators that turn a raw crawl into training data for language models.

Each module is one operator with a general function from DataFrames to a
DataFrame and, where it feeds a report, a ``*_report(spark, data_dir)``
function that applies it to a whole stored table.
"""
