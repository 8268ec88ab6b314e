"""Survey jobs: each reads the raw tables under a folder and returns its result DataFrame.

Every job has the signature ``job(spark, root) -> DataFrame`` where ``root`` is a
folder holding one Parquet table per survey table. Where a job's result can be
stated in SQL, a DuckDB statement computing the same rows sits beside it as a
``*_SQL`` constant.
"""
