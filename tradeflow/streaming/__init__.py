"""Structured Streaming jobs: the same operators over unbounded trade topics and landed files.

Every durable query has a name and its own checkpoint folder below the
session's ``spark.checkpoint.dir`` (a shared folder on a cluster), so a
restarted query resumes its offsets and state without loss or repeats.
"""
