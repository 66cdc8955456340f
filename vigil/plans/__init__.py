"""Whole jobs: each reads the stored tables from a folder and returns a DataFrame.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds the
tables as ``<name>.parquet``; jobs that write output put it in a fresh
folder under the session's shared checkpoint folder.
"""
