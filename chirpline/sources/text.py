"""Text files: one row per line in, unordered headerless shards out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F


def read_lines(spark: SparkSession, glob: str | list[str]) -> DataFrame:
    """Every line of every file matching ``glob`` as ``value``."""
    return spark.read.text([glob] if isinstance(glob, str) else list(glob))


def read_numbered_lines(spark: SparkSession, glob: str | list[str]) -> DataFrame:
    """Every line with its ``source_file`` and ``line_no``, from 1.

    Large files are read in blocks by several tasks.  A first pass counts each block's
    lines, so a line's number is its place in its block after the lines of earlier blocks.
    """
    placed = read_lines(spark, glob).select(
        F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), "value",
    )
    blocks = placed.groupBy("source_file", "block").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("source_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("source_file", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) + 1 - F.col("first")).alias("shift"))
    return placed.join(starts, ["source_file", "block"]).select("source_file", (F.col("place") + F.col("shift")).alias("line_no"), "value")


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a single string column as text shards; fails if ``path`` exists."""
    lines.write.mode("errorifexists").text(path)
