"""Jobs over a data folder holding the four input tables as Parquet.

Every public job takes ``(spark, data_dir)`` plus keyword parameters with
defaults and returns a DataFrame.  Tables a job must write go under the
session's shared folder (``spark.checkpoint.dir``).
"""
