"""Predefined jobs with the signature `query(spark, folder)` that run on a folder of input tables.

The input folder is never modified. Jobs that write create a scratch catalog under
`spark.checkpoint.dir` as an overlay on the input tables, and return the results read back from it.
"""
