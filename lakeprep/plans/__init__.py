"""Data lake jobs and reports, composed from the operators and the retail table specs.

Functions named ``run_*`` are jobs that write to a caller-supplied path. Functions that take only
``(spark, folder)`` are queries: they read the tables in that folder and return a DataFrame, and
any data they write goes to a new folder in the shared scratch space. The ``*_sql`` modules contain
equivalent DuckDB queries, which the tests use as an independent reference implementation.
"""
