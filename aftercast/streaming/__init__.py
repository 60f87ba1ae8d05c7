"""Streaming jobs that update tables incrementally as data arrives.

Weather data can arrive days late and must never be dropped, which rules out watermarks, and without them
Spark's state store would grow without bound. These jobs therefore keep state in their own partitioned tables:
each micro-batch reads and rewrites only the affected partitions, and replaying a batch is a no-op.
"""
