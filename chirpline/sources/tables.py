"""Readers for the Parquet tables the jobs receive (one file or folder per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from chirpline.session import use_utc


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    use_utc(spark)
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "archive_lines")


def tweet_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tweet_json_lines")


def new_excerpts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "new_excerpts")


def status_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "status_feed")


def message_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "message_envelopes")


def areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "areas")


def distinct_statuses(statuses: DataFrame) -> DataFrame:
    """One row per status_id.  Redelivered statuses are identical rows, so any copy will do."""
    return statuses.dropDuplicates(["status_id"])
