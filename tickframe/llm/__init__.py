"""Operators that prepare large text corpora for training language models.

Each module holds one operator: a general ``DataFrame -> DataFrame`` function and a job
``<name>_job(spark, tables_dir)`` that applies it to a whole table.
"""
