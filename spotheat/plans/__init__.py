"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a directory of input tables (see ``sources.inputs``) and is never written to. A query that
runs a job does so in a new warehouse under ``spark.checkpoint.dir`` and reads its result back from
there. Decimals are cast to double only in the final step; all earlier steps are exact.

A ``.sql`` file next to a query is an independent reference implementation in DuckDB SQL. It documents
the query, and the tests compare the two results.
"""
