"""Reports over the message topic (``message_envelopes``).

Every report starts from one message per ``message_id`` (its earliest delivery).
Windowed reports apply the lateness rule of :mod:`chirpline.operators.windows`:
a message counts in a window only if it was received by the window's end plus the
delay, exactly what the streaming jobs' watermark enforces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from chirpline.operators import messages as M
from chirpline.operators import windows as W
from chirpline.sources.tables import message_envelopes
from chirpline.session import use_utc


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct message, decoded or not (``reason`` says why not)."""
    use_utc(spark)
    return M.decode(M.first_deliveries(message_envelopes(spark, data_dir)))


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded messages, spam kept, one row per message id."""
    return M.decoded(messages(spark, data_dir)).select(*M.DECODED_COLUMNS)


def decode_message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that fail strict decoding, with the first failing rule."""
    return M.quarantined(messages(spark, data_dir))


def occurrences(spark: SparkSession, data_dir: str, prefix: str = M.SPAM_PREFIX) -> DataFrame:
    """One row per hashtag occurrence of decoded non-spam messages (with receipt time)."""
    good = M.filter_spam_users(M.decoded(messages(spark, data_dir)), prefix)
    return M.explode_hashtags(good, "message_id", "publish_time", "received_at")


def hashtag_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    return occurrences(spark, data_dir).select("message_id", "publish_time", "hashtag")


def message_redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per message id: publish time, first receipt, deliveries, differing copies."""
    use_utc(spark)
    env = message_envelopes(spark, data_dir)
    return env.groupBy("message_id").agg(
        F.min(F.struct("received_at", "publish_time")).alias("first"),
        F.count(F.lit(1)).alias("deliveries"),
        ((F.min("payload") != F.max("payload")) | (F.min("publish_time") != F.max("publish_time")))
        .alias("payload_differs"),
    ).select(
        "message_id",
        F.col("first.publish_time").alias("publish_time"),
        F.col("first.received_at").alias("first_received_at"),
        "deliveries",
        "payload_differs",
    )


def hashtag_window_counts(spark: SparkSession, data_dir: str, length_min: float = 1, slide_min: float | None = None,
                          delay_seconds: int = 0) -> DataFrame:
    """Counted occurrences per window and hashtag, no top-N cut."""
    return W.count_in_windows(occurrences(spark, data_dir), length_min, slide_min, delay_seconds)


def hashtag_counts_tumbling(spark: SparkSession, data_dir: str, length_min: float = 1, delay_seconds: int = 0) -> DataFrame:
    return hashtag_window_counts(spark, data_dir, length_min, None, delay_seconds).select(
        "window_start", "window_end", "hashtag", "count"
    )


def hashtag_counts_sliding(spark: SparkSession, data_dir: str, length_min: float = 5, slide_min: float = 1,
                           delay_seconds: int = 0) -> DataFrame:
    return hashtag_window_counts(spark, data_dir, length_min, slide_min, delay_seconds).select(
        "window_start", "window_end", "hashtag", "count"
    )


def popular_hashtags(spark: SparkSession, data_dir: str, length_min: float = 1, slide_min: float = 1, n: int = 10,
                     delay_seconds: int = 0) -> DataFrame:
    """Top ``n`` hashtags per window, stamped with the window's last millisecond."""
    counts = hashtag_window_counts(spark, data_dir, length_min, slide_min, delay_seconds)
    return W.stamp_hashtag_counts(W.top_n_per_window(counts, n))


def sliding_popular_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten hashtags per five-minute window sliding every minute."""
    return popular_hashtags(spark, data_dir, length_min=5, slide_min=1)


def popular_hashtags_sparse_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten hashtags in one-minute windows that start every five minutes."""
    return popular_hashtags(spark, data_dir, length_min=1, slide_min=5)


def popular_hashtag_lines(spark: SparkSession, data_dir: str, length_min: float = 1, slide_min: float = 1,
                          n: int = 10, delay_seconds: int = 0) -> DataFrame:
    """The per-window text lines the file sink writes: window bounds and ``hashtag,count,time``."""
    counts = hashtag_window_counts(spark, data_dir, length_min, slide_min, delay_seconds)
    return W.format_hashtag_counts(W.top_n_per_window(counts, n)).select("window_start", "window_end", "line")


def _decoded_windows(spark: SparkSession, data_dir: str, delay_seconds: int = 0) -> DataFrame:
    good = M.decoded(messages(spark, data_dir))
    return W.assign_windows(good, "publish_time", 1).where(W.on_time(delay_seconds=delay_seconds))


def spam_share_per_minute(spark: SparkSession, data_dir: str, prefix: str = M.SPAM_PREFIX) -> DataFrame:
    """Per minute: counted decoded messages and the share from job-posting bots."""
    return (
        _decoded_windows(spark, data_dir)
        .groupBy("window_start")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count(F.when(M.is_spam(F.col("usr"), prefix), 1)).alias("spam_messages"),
        )
        .withColumn("spam_share", F.col("spam_messages") / F.col("messages"))
    )


def distinct_users_per_window(spark: SparkSession, data_dir: str, prefix: str = M.SPAM_PREFIX) -> DataFrame:
    """Per minute: counted non-spam messages and their exact distinct users."""
    return (
        M.filter_spam_users(_decoded_windows(spark, data_dir), prefix)
        .groupBy("window_start")
        .agg(F.count(F.lit(1)).alias("messages"), F.countDistinct("usr").alias("users"))
    )


def approx_distinct_users_per_window(spark: SparkSession, data_dir: str, rsd: float = 0.01,
                                     prefix: str = M.SPAM_PREFIX) -> DataFrame:
    """Per minute: counted non-spam messages and a HyperLogLog++ estimate of distinct users."""
    return (
        M.filter_spam_users(_decoded_windows(spark, data_dir), prefix)
        .groupBy("window_start")
        .agg(F.count(F.lit(1)).alias("messages"), F.approx_count_distinct("usr", rsd).alias("users_estimate"))
    )


def late_messages_per_window(spark: SparkSession, data_dir: str, delay_seconds: int = 0) -> DataFrame:
    """Per one-minute publish window: messages, late ones, and the worst lateness in seconds."""
    use_utc(spark)
    first = M.first_deliveries(message_envelopes(spark, data_dir))
    windowed = W.assign_windows(first, "publish_time", 1)
    lateness = (F.unix_micros("received_at") - F.unix_micros("window_end")) / F.lit(1e6)
    late = ~W.on_time(delay_seconds=delay_seconds)
    return windowed.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(late, 1)).alias("late_messages"),
        F.max(F.when(late, lateness)).cast("double").alias("max_lateness_seconds"),
    )


def hashtag_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hashtag: first publish time, occurrences and distinct messages."""
    return occurrences(spark, data_dir).groupBy("hashtag").agg(
        F.min("publish_time").alias("first_seen"),
        F.count(F.lit(1)).alias("occurrences"),
        F.countDistinct("message_id").alias("messages"),
    )


def hashtag_growth(spark: SparkSession, data_dir: str, length_min: int = 10) -> DataFrame:
    """Per window and hashtag: the count and the count in the window just before (0 if none)."""
    windowed = W.assign_windows(occurrences(spark, data_dir), "publish_time", length_min)
    counts = windowed.groupBy("window_start", "hashtag").agg(F.count(F.lit(1)).alias("count"))
    by_tag = Window.partitionBy("hashtag").orderBy("window_start")
    prev_start = F.lag("window_start").over(by_tag)
    prev_count = F.lag("count").over(by_tag)
    adjacent = prev_start == (F.col("window_start") - F.expr(f"INTERVAL {int(length_min)} MINUTES"))
    return counts.select(
        "window_start", "hashtag", "count",
        F.when(adjacent, prev_count).otherwise(F.lit(0)).cast("bigint").alias("previous_count"),
    )


def approx_heavy_hashtags(spark: SparkSession, data_dir: str, share: float = 0.001) -> DataFrame:
    """Hashtags holding at least ``share`` of all non-spam hashtag use, with their counts.

    Counts are exact (a partial-then-final hash aggregate, so hot tags are combined
    per task); the total is a scalar subquery.  Exact counts satisfy any error bound
    an approximate heavy-hitter sketch would promise.
    """
    counts = occurrences(spark, data_dir).groupBy("hashtag").agg(F.count(F.lit(1)).alias("c"))
    return spark.sql(
        "SELECT hashtag, c AS estimated_count FROM {counts} "
        "WHERE c >= :share * (SELECT sum(c) FROM {counts})",
        args={"share": float(share)},
        counts=counts,
    )


# ---- cross-check SQL (DuckDB) over a view ``message_envelopes`` -----------------

MESSAGE_REDELIVERY_REPORT_SQL = (
    "SELECT message_id, arg_min(publish_time, (received_at, publish_time)) AS publish_time, "
    "min(received_at) AS first_received_at, count(*) AS deliveries, "
    "(min(payload) <> max(payload) OR min(publish_time) <> max(publish_time)) AS payload_differs "
    "FROM message_envelopes GROUP BY message_id"
)
LATE_MESSAGES_PER_WINDOW_SQL = (
    "WITH first AS (SELECT message_id, arg_min(publish_time, received_at) AS publish_time, min(received_at) AS received_at "
    "FROM message_envelopes GROUP BY message_id), w AS (SELECT *, time_bucket(INTERVAL 1 MINUTE, publish_time) AS window_start "
    "FROM first) SELECT window_start, count(*) AS messages, "
    "count(*) FILTER (WHERE received_at > window_start + INTERVAL 1 MINUTE) AS late_messages, "
    "max(epoch(received_at - (window_start + INTERVAL 1 MINUTE))) FILTER (WHERE received_at > window_start + INTERVAL 1 MINUTE) "
    "AS max_lateness_seconds FROM w GROUP BY window_start"
)
