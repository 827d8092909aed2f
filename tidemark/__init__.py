"""tidemark: mergeable, time-bucketed data profiles on Spark.

Read a table, a SQL query or one day of a table; group its rows by time
bucket and optional segment columns; and summarise every column as a
profile that can be stored, merged across runs and published.
"""

__version__ = "0.1.0"
