"""Transforms over raw archive lines: splitting, user extraction, parsing and keys.

A raw line is split at every ``|`` and trailing empty fields are dropped, so
``a|b|c|`` has three fields and ``a|b|c||x`` has five.  There is no quoting: a
``|`` inside the content shifts every later field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from chirpline.functions.javanum import (
    archive_time,
    empty_to_null,
    jvm_flag,
    jvm_floating,
    jvm_integer,
)
from chirpline.functions.pinning import pin
from chirpline.schemas import ARCHIVE_FIELDS

# Reasons a line is rejected, in the order the fields are checked.
REJECT_ORDER = ["tweetid", "longitude", "latitude", "favourites", "sentiment"]


def split_fields(value: Column) -> Column:
    """The fields of a raw line, trailing empty fields removed."""
    return F.split(F.regexp_replace(value, r"\|+\z", ""), r"\|")


def field(parts: Column, index: int) -> Column:
    """Field ``index`` (0-based) or null when the line is shorter."""
    return F.get(parts, F.lit(index))


def extract_users(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """One ``usr`` row per line with at least four fields; shorter lines are skipped."""
    return (
        pin(lines, split_fields(F.col(value_col)), "parts", value_col)
        .where(F.size("parts") > 3)
        .select(field(F.col("parts"), 3).alias("usr"))
    )


def dedup_key(parts: Column) -> Column:
    """Field 1 when non-empty, else field 0, as exact text; null for lines with fewer than two fields."""
    return F.when(F.size(parts) >= 2, F.coalesce(empty_to_null(field(parts, 1)), field(parts, 0)))


def derive_dedup_key(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Key every line for de-duplication; keyless lines carry a null ``dedup_key``."""
    return lines.withColumn("dedup_key", dedup_key(split_fields(F.col(value_col))))


def parse_tweets(lines: DataFrame, value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Parse raw lines into typed, flat tweet columns plus a ``reject_reason``.

    Absent or empty fields take their defaults (empty text, zero, false).  A line
    whose non-empty tweetid, longitude, latitude, favourites or sentiment is invalid
    gets the first failing field's name as ``reject_reason``; kept lines have null.
    ``raw_*`` columns keep the non-empty raw text of the checked fields, for reports
    that distinguish a defaulted value from a stated one.  ``keep`` names input
    columns to carry along (for example ``source_file`` and ``line_no``).
    """
    keep = keep or []
    base = pin(
        lines.select(*keep, F.col(value_col).alias("value")), split_fields(F.col("value")), "parts", *keep, "value"
    )
    raw = {name: empty_to_null(field(F.col("parts"), i)) for i, name in enumerate(ARCHIVE_FIELDS)}
    typed = {
        "tweetid": jvm_integer(raw["tweetid"], "bigint"),
        "longitude": jvm_floating(raw["longitude"], "double"),
        "latitude": jvm_floating(raw["latitude"], "double"),
        "favourites": jvm_integer(raw["favourites"], "int"),
        "sentiment": jvm_floating(raw["sentiment"], "float"),
    }
    failures = [
        F.when(raw[name].isNotNull() & typed[name].isNull(), F.lit(name)) for name in REJECT_ORDER
    ]
    return base.select(
        *keep,
        "value",
        F.coalesce(raw["key"], F.lit("")).alias("key"),
        F.coalesce(typed["tweetid"], F.lit(0).cast("bigint")).alias("tweetid"),
        F.coalesce(raw["content"], F.lit("")).alias("content"),
        F.coalesce(raw["usr"], F.lit("")).alias("usr"),
        F.coalesce(raw["tstamp"], F.lit("")).alias("tstamp"),
        F.coalesce(typed["longitude"], F.lit(0.0)).alias("longitude"),
        F.coalesce(typed["latitude"], F.lit(0.0)).alias("latitude"),
        jvm_flag(raw["geolocated"]).alias("geolocated"),
        F.coalesce(raw["language"], F.lit("")).alias("language"),
        F.coalesce(raw["place"], F.lit("")).alias("place"),
        F.coalesce(typed["favourites"], F.lit(0)).alias("favourites"),
        F.coalesce(typed["sentiment"], F.lit(0.0).cast("float")).alias("sentiment"),
        raw["tweetid"].alias("raw_tweetid"),
        raw["favourites"].alias("raw_favourites"),
        raw["sentiment"].alias("raw_sentiment"),
        F.coalesce(*failures).alias("reject_reason"),
    )


FLAT_TWEET_COLUMNS = [
    "key", "tweetid", "content", "usr", "tstamp", "longitude", "latitude",
    "geolocated", "language", "place", "favourites", "sentiment",
]


def kept_tweets(parsed: DataFrame) -> DataFrame:
    """Lines the converter keeps."""
    return parsed.where(F.col("reject_reason").isNull())


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Lines the converter rejects, with the first failing field."""
    return parsed.where(F.col("reject_reason").isNotNull())


def nest_location(tweets: DataFrame) -> DataFrame:
    """The converter's record shape: ten fields, location nested, in archive order."""
    return tweets.select(
        "key", "tweetid", "content", "usr", "tstamp",
        F.struct("longitude", "latitude", "geolocated").alias("location"),
        "language", "place", "favourites", "sentiment",
    )


def with_archive_time(tweets: DataFrame, name: str = "ts") -> DataFrame:
    """Add the UTC time of ``tstamp`` when it is exactly ``yyyy-MM-dd HH:mm:ss``, else null."""
    return tweets.withColumn(name, archive_time(F.col("tstamp")))


def rated_sentiment(tweets: DataFrame) -> DataFrame:
    """Rows whose sentiment was stated and finite, with ``sentiment_value`` widened to double."""
    value = F.col("sentiment").cast("double")
    return tweets.where(
        F.col("raw_sentiment").isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    ).withColumn("sentiment_value", value)
