"""Query plans: each function takes ``(spark, folder)`` with the project tables and returns a DataFrame.

Reference SQL sits beside each query as a constant (DuckDB dialect, over
views named like the tables) so tests can compare the two.
"""
