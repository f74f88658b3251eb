"""End-to-end jobs: each reads the input tables from a folder and returns its result.

Every job function takes ``(spark, root)`` where ``root`` holds the tables as
``{root}/{name}.parquet``.
"""
