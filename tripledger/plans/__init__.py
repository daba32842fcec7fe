"""Predefined queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

The data directory is never modified. Queries write any tables or reports under `output`, which
defaults to a new working directory on the cluster's shared storage. Fault-injection scenarios
always start in a new working directory.

Each module has a companion `_sql` module that computes the same results in DuckDB SQL,
independently of the Spark code. The tests compare the two implementations.
"""
