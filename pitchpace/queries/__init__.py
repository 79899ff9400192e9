"""Predefined queries over a folder of input tables.

Every public function in the query modules takes ``(spark, data_dir)`` and returns a DataFrame. Each
query reads from the input tables and shares no state with the others. Queries that write tables use
a new folder under ``spark.checkpoint.dir``. ``sql/`` contains the equivalent DuckDB SQL.
"""
