"""Preparation of text corpora for language-model training.

Each module holds one operator over DataFrames; ``jobs`` has one entry point
``(spark, source_dir)`` per operator, reading ``documents`` and the other
corpus tables from ``<source_dir>/<table>.parquet``.
"""
