"""Archive tweets put in relation: posting sessions, what hashtags go with, and copies of one tweet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from chirpline.operators import archive as A
from chirpline.operators.graph import connected_components
from chirpline.plans.archive_reports import kept_archive
from chirpline.plans.tables import DEFAULT_DATABASE, append_load, rows_of_load
from chirpline.session import keep_table, use_utc

#: A hashtag as written in text: at its start or after a space or tab.
WRITTEN_HASHTAG = r"(?<![^ \t])#([\p{L}\p{M}\p{N}_]+)"


def join_sessions(pieces: DataFrame, keys: list[str], gap_seconds: int) -> DataFrame:
    """Join pieces of sessions that follow each other, within ``keys``, in less than the gap."""
    in_order = Window.partitionBy(*keys).orderBy("session_start")
    pause = F.unix_seconds("session_start") - F.unix_seconds(F.lag("session_end").over(in_order))
    starts = pieces.withColumn("starts", F.when(pause < gap_seconds, 0).otherwise(1))
    numbered = starts.withColumn("session", F.sum("starts").over(in_order))
    return numbered.groupBy(*keys, "session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("tweets").alias("tweets")
    ).drop("session")


def user_posting_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each user's posting sessions: tweets that follow each other in less than ``gap_minutes``.

    Sessions are found per user and day first and then joined across days, so that no
    task sorts all tweets of a very active user.
    """
    use_utc(spark)
    timed = A.with_archive_time(kept_archive(spark, data_dir)).where(F.col("ts").isNotNull())
    moments = timed.groupBy("usr", F.col("ts").alias("session_start")).agg(F.count("*").alias("tweets"))
    by_day = moments.withColumn("session_end", F.col("session_start")).withColumn("day", F.to_date("session_start"))
    daily = join_sessions(by_day, ["usr", "day"], gap_minutes * 60)
    return join_sessions(daily.drop("day"), ["usr"], gap_minutes * 60)


def hashtag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hashtag written in archive tweets: tweets, rated tweets and their average stated sentiment."""
    use_utc(spark)
    value = F.col("sentiment").cast("double")
    finite = F.col("raw_sentiment").isNotNull() & ~F.isnan(value) & (F.abs(value) != float("inf"))
    hashtags = F.array_distinct(F.regexp_extract_all("content", F.lit(WRITTEN_HASHTAG), F.lit(1)))
    return (
        kept_archive(spark, data_dir).select(F.explode(hashtags).alias("hashtag"), F.when(finite, value).alias("value"))
        .groupBy("hashtag").agg(F.count("*").alias("tweets"), F.count("value").alias("rated"), F.avg("value").alias("avg_sentiment"))
    )


def merge_copies(tweets: DataFrame) -> DataFrame:
    """One row per tweet from all its copies: rows with the same tweetid or key, directly or through other rows.

    ``tweets`` has the archive's flat columns, ``source_file`` and ``line_no``.  Tweetid 0
    and an empty key identify nothing; rows with neither are left out.  The last copy
    gives the columns, but the smallest tweetid and the highest favourites count stand.
    """
    last = F.max(F.struct("source_file", "line_no", *A.FLAT_TWEET_COLUMNS))
    known = tweets.where("tweetid <> 0 OR key <> ''")
    # Repeats of the same two identifiers are merged first, so no step below sees a hot tweet's rows.
    once = keep_table(known.groupBy("tweetid", "key").agg(
        F.count("*").alias("copies"), F.max("favourites").alias("favourites"), last.alias("last")))
    by_id = F.when(F.col("tweetid") != 0, F.concat(F.lit("id "), F.col("tweetid").cast("string")))
    by_key = F.when(F.col("key") != "", F.concat(F.lit("key "), F.col("key")))
    named = once.withColumn("a", F.coalesce(by_id, by_key)).withColumn("b", F.coalesce(by_key, by_id))
    nodes = named.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = connected_components(nodes, named.where("a <> b").select("a", "b"))
    merged = named.join(labels, named["a"] == labels["node"]).groupBy("label").agg(
        F.sum("copies").alias("copies"), F.max("favourites").alias("favourites"),
        F.coalesce(F.min(F.when(F.col("tweetid") != 0, F.col("tweetid"))), F.lit(0).cast("bigint")).alias("tweetid"),
        F.max("last").alias("last"),
    )
    own = {"tweetid", "favourites"}
    return merged.select(*[F.col(c if c in own else f"last.{c}").alias(c) for c in A.FLAT_TWEET_COLUMNS], "copies")


def merge_tweet_copies_job(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Merge all copies of each archive tweet into the table ``merged_tweets`` and return the rows written."""
    use_utc(spark)
    merged = merge_copies(kept_archive(spark, data_dir, keep=["source_file", "line_no"]))
    return rows_of_load(spark, append_load(spark, database, {"merged_tweets": merged}), "merged_tweets", database)
