"""Structured Streaming jobs: topic mirroring, publishing, keyed-store ingest, word counts.

Tables are written by Spark's own file sink, which counts each micro-batch once however
often it is replayed, and running values are the state of the stream.
"""
