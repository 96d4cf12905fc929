"""Named queries. Each takes a SparkSession and a landing directory, and returns a DataFrame.

Queries that write tables use a temporary warehouse and return the data read back from it. To persist the tables, run
the underlying job or stream with your own warehouse. Where a result can be expressed in plain SQL, a ``*_SQL``
constant next to the query holds the reference SQL, in the DuckDB dialect, over views named after the landed files.
The tests compare each query's output with its reference SQL.
"""
