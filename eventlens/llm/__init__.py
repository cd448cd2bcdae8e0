"""Operators that prepare text collections for language-model training.

Each module holds one operator from DataFrame to DataFrame plus a job taking
``(spark, tables_dir)`` that applies it to a whole table.  Nothing else in the
library imports this subpackage.

Shared conventions: a null text is an empty text; columns that an operator adds
replace input columns of the same name; every other input column passes through.
"""
