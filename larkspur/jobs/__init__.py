"""Runnable jobs: each takes a SparkSession and the folder holding the raw tables.

Jobs that write (cleaned catalogue, exports, store snapshots, streams) put their
output in a fresh run folder under the session's shared checkpoint folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""
