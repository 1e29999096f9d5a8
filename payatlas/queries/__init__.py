"""Predefined queries. Each takes a SparkSession and the directory containing the input tables.

Queries that can be expressed in SQL have a DuckDB reference implementation in the matching `_sql`
module, written independently of the Spark plan. The tests compare the two results.
"""
