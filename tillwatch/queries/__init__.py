"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries never modify the data directory; any tables they write go to scratch space. Where a result
can be expressed in DuckDB, the query is paired with SQL as an independent reference implementation.
"""
