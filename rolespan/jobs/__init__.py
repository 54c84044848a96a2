"""Runnable jobs: each takes a SparkSession and the folder holding the roster tables.

Every job reads ``<tables_dir>/<table>.parquet`` and returns a lazy DataFrame
(jobs with side effects also write their outputs first). Parameters such as
``as_of`` have reproducible defaults and can be passed by keyword.
"""
