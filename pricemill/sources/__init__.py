"""Data sources and sinks: published files, the warehouse, backups and relational databases.

Every location is a path or URI on a file system accessible to Spark.
"""
