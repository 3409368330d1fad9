"""Operators for preparing language-model training data: chat formatting, duplicate
removal, benchmark decontamination, quality and language scoring, sharding, packing
and token files.

Each module holds one operator that takes a DataFrame and the names of its columns;
``jobs`` applies them to a folder of tables.  Columns that an operator does not name
are ignored, so a table may carry further columns of any name.
"""
