"""chirpline: batch and streaming analytics over collected tweets, built on Spark.

The package is a set of DataFrame -> DataFrame transforms (``operators``), value
expressions that reproduce the archive's parsing rules (``functions``), readers and
writers (``sources``), whole reports and jobs (``plans``) and Structured Streaming
jobs (``streaming``).  Everything runs on Spark's built-in expressions.
"""

__version__ = "0.1.0"
