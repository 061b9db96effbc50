"""Operators for preparing language-model training data.

Each module holds one operator with a general interface and one job of the
form ``(spark, data_folder) -> DataFrame`` that applies it to a whole table.
The rest of the library does not import this subpackage.
"""
