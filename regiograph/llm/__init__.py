"""Operators for preparing language-model training text with Spark.

Every operator takes and returns DataFrames and has its own module; the report
functions at the end of each module take ``(spark, data_dir)`` and run the
operator over the whole ``documents`` or ``pages`` table of that folder.
"""
