"""Whole jobs: ``job(spark, data_dir, ...) -> DataFrame``.

``data_dir`` holds the landed line tables ``play_lines``, ``artist_lines`` and
``alias_lines`` (Parquet, one row per text line).  Jobs that publish a table
write it under ``tables`` (default: a folder per input directory below the
session's tables root) and return the written table.
"""
