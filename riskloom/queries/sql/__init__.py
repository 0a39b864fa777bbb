"""DuckDB SQL reference implementations of the queries, over views named after the source tables.

The statements favour clarity over speed and share no code with the Spark jobs. The tests compare
the results of both implementations. Each module mirrors the query module of the same name.
"""
