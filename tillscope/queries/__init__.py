"""Predefined queries over a data directory, each a function of (spark, data_dir).

`dataset` describes the directory layout. The `*_sql` modules are DuckDB SQL reference implementations,
written for clarity rather than scale; the tests compare their results with the Spark queries.
"""
