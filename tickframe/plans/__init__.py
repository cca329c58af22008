"""The jobs, each a composition of sources, functions and operators.

Every module offers DataFrame -> DataFrame functions for composition, plus ``*_job``
functions of ``(spark, tables_dir)`` that read the landed tables and run one job whole.
"""
