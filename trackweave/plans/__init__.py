"""Predefined queries. Each takes a SparkSession and a directory of tables, and returns a DataFrame.

Queries that run a job use a work folder under ``spark.checkpoint.dir`` and return the job's stored
output, which stays readable until the application ends.
"""
