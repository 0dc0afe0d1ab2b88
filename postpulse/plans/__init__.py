"""Named queries. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Each ``x_sql`` module defines reference DuckDB SQL for the queries in module ``x``, over the same
tables. The tests compare each query's output with that of its reference SQL.
"""

# Default topic for single-topic queries.
DEFAULT_ANCHOR = "acme"
