"""Operators for preparing language-model training data at corpus scale.

Each module holds one operator with its general interface and a ``run_*`` job that applies it to
a whole table of ``<tables_dir>/<table>.parquet`` files.
"""
