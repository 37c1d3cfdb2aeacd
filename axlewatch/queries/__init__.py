"""Predefined queries over a folder of the fleet's Parquet tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Intermediate tables are written to a new
scratch folder. Where a query can be expressed in SQL, a constant named after it holds the DuckDB
equivalent, written independently of the Spark code so that the two can be cross-checked.
"""
