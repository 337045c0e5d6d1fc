"""Jobs and reports exposed as functions that take `(spark, data_dir)` and return a DataFrame.

Each query reads the raw tables in `data_dir` and runs its upstream dependencies. Outputs go to a
scratch lake scoped to the Spark application. To persist outputs or use real secrets, call the
jobs in `riskmesh.plans` and `riskmesh.streaming`, or use the command line.

The `*_sql` modules are DuckDB SQL reference implementations, using brute force where simpler.
The tests compare the Spark results against them.
"""
