"""Preparing text corpora for language-model training.

Every operator takes a DataFrame with an id and a text column, reads only those
two, treats a null text as an empty one, and returns new columns beside
``doc_id``; other columns of the input may have any name. ``jobs`` holds whole
jobs of the form ``job(spark, data_dir)`` over the tables of a data folder.
"""
