"""Job definitions, grouped by subject area.

Each job has a DataFrame transformation that takes its thresholds as parameters, and an entry point
``(spark, data_dir)`` that runs it on the Parquet source tables in a directory.
"""
