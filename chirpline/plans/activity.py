"""Active users and favourites over the last days, from one small summary per day.

A day's summary holds its number of tweets and two sketches, one of its users and one of its
favourites counts.  Sketches of several days can be merged, so any range of days is answered
without reading tweets again, and a new day only adds its own summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from chirpline.operators.archive import with_archive_time
from chirpline.plans.archive_reports import kept_archive
from chirpline.session import keep_table, use_utc

#: 2^16 registers estimate distinct users within 0.4% (one standard deviation).
USER_REGISTERS = 16
#: A quantile sketch of this size is within 0.5% of the rank asked for.
QUANTILE_SIZE = 800


def summarise_days(tweets: DataFrame) -> DataFrame:
    """A row per ``day``: ``tweets``, sketches of ``usr`` and ``favourites``, and the number of ``rated`` tweets.

    Null favourites are not rated, and null users and favourites are in no sketch.  The sketch
    would skip an empty name, so all names begin with "@" in it.
    """
    return tweets.groupBy("day").agg(
        F.count("*").alias("tweets"), F.hll_sketch_agg(F.concat(F.lit("@"), "usr"), USER_REGISTERS).alias("users"),
        F.count("favourites").alias("rated"), F.kll_sketch_agg_bigint("favourites", QUANTILE_SIZE).alias("favourites"),
    )


def rolling_activity(summaries: DataFrame, ranges: tuple[int, ...] = (7, 28)) -> DataFrame:
    """For each day and each number of ``days`` that end with it: tweets, estimated users and median favourites.

    The median is null if no tweet of the range is rated.
    """
    days = F.explode(F.array(*map(F.lit, ranges))).alias("days")
    ahead = F.explode(F.sequence(F.lit(0), F.col("days") - 1)).alias("ahead")
    counted_in = summaries.select("*", days).select("*", ahead).withColumn("last_day", F.date_add("day", F.col("ahead")))
    merged = counted_in.join(summaries.select(F.col("day").alias("last_day")), "last_day", "left_semi").groupBy("last_day", "days").agg(
        F.sum("tweets").alias("tweets"), F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users_estimate"),
        F.sum("rated").alias("rated"), F.kll_merge_agg_bigint("favourites").alias("favourites"),
    )
    median = F.when(F.col("rated") > 0, F.kll_sketch_get_quantile_bigint("favourites", F.lit(0.5)))
    return merged.select("last_day", "days", "tweets", "users_estimate", median.alias("favourites_median"))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly and monthly activity for each day of the archive, from a table of its days' summaries."""
    use_utc(spark)
    stated = F.when(F.col("raw_favourites").isNotNull(), F.col("favourites").cast("bigint")).alias("favourites")
    timed = with_archive_time(kept_archive(spark, data_dir)).where("ts IS NOT NULL")
    return rolling_activity(keep_table(summarise_days(timed.select(F.to_date("ts").alias("day"), "usr", stated))))
