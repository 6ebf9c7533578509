"""Predefined pipelines over a data directory. Each plan takes `(spark, data_dir)` and returns a DataFrame.

Plans never write to the data directory. Any output goes to a new directory under
`spark.checkpoint.dir`. Streaming plans replay a table in several micro-batches and stop once they
have caught up. If a plan has a SQL equivalent, it is stored in `sql/` under the plan's name.
"""
