"""Learned hashtag suggestions and topics, judged by the hashtags that statuses really have."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window, functions as F

from chirpline.plans import learning


SCALES = ["sf0.001", "sf0.1"]


@pytest.mark.parametrize("scale", SCALES)
def test_suggestions_hit_and_beat_the_most_used_hashtags(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    found = learning.subject_hashtag_suggestion(spark, folder).cache()
    tags = spark.read.parquet(f"{folder}/subject_statuses.parquet").dropDuplicates(["status_id"]).select("status_id", "hashtags")
    usual = tags.where("status_id % 10 <> 0").select(F.explode(F.array_distinct("hashtags")).alias("tag")).groupBy("tag").count()
    most_used = F.array(*[F.lit(r["tag"]) for r in usual.where("tag IS NOT NULL").orderBy(F.desc("count")).limit(3).collect()])
    rates = found.join(tags, "status_id").agg(
        F.avg(F.col("hit").cast("int")).alias("ours"), F.avg(F.coalesce(F.arrays_overlap("hashtags", most_used), F.lit(False)).cast("int")).alias("usual")
    ).first()
    assert rates["ours"] > 0.5 and rates["ours"] > 3 * rates["usual"]
    assert found.where(F.size(F.array_distinct("suggestions")) != 3).isEmpty()


@pytest.mark.parametrize("scale", SCALES)
def test_statuses_with_a_common_hashtag_share_a_topic(spark, data_root, scale):
    """The share of equal topics among pairs with a hashtag in common, and among all pairs."""
    folder = os.path.join(data_root, scale)
    topics = learning.subject_topics(spark, folder).cache()
    tags = spark.read.parquet(f"{folder}/subject_statuses.parquet").dropDuplicates(["status_id"]).select("status_id", F.explode(F.array_distinct("hashtags")).alias("tag"))

    def equal_pairs(rows, *group):
        n, all_of = F.col("n"), Window.partitionBy(*group)
        counts = rows.groupBy(*group, "topic").agg(F.count("*").alias("n"))
        return counts.select(*group, (F.sum(n * (n - 1)).over(all_of) / (F.sum(n).over(all_of) * (F.sum(n).over(all_of) - 1))).alias("share"), F.sum(n).over(all_of).alias("size")).distinct()

    by_tag = equal_pairs(topics.join(tags, "status_id").where("tag IS NOT NULL"), "tag").where("size > 1")
    assert by_tag.agg(F.sum(F.col("share") * F.col("size")) / F.sum("size")).first()[0] > 0.75
    assert equal_pairs(topics.withColumn("all", F.lit(1)), "all").first()["share"] < 0.15
    assert topics.count() == topics.select("status_id").distinct().count()


def _counting(spark):
    """A function that returns its text, and the number of texts it was given so far."""
    seen = spark.sparkContext.accumulator(0)

    def note(text):
        seen.add(1)
        return text

    return F.udf(note, "string"), seen


def test_suggestions_read_each_status_once(spark):
    note, seen = _counting(spark)
    statuses = spark.range(40, numPartitions=2).select(
        F.col("id").alias("status_id"), note(F.concat(F.lit("word"), F.col("id") % 4)).alias("text"), F.array(F.concat(F.lit("tag"), F.col("id") % 4)).alias("tags")
    )
    found = learning.suggest_hashtags(statuses, k=1).collect()
    assert {r["status_id"]: r["suggested"] for r in found} == {0: ["tag0"], 10: ["tag2"], 20: ["tag0"], 30: ["tag2"]}
    assert seen.value == 40


def test_spam_scores_read_each_message_once(spark):
    note, seen = _counting(spark)
    # Accounts and messages made up for the test.
    messages = spark.range(40, numPartitions=2).select(
        note(F.concat(F.when(F.col("id") % 2 == 0, "tmj_").otherwise("ann"), F.col("id") % 20)).alias("usr"), F.lit("some words").alias("tweet"),
        *[F.array(F.lit("tag")).alias(c) for c in ("hashtags", "mentions")], F.lit("x").alias("place_name"), F.lit(True).alias("geolocated"), F.lit("en").alias("lang"),
    )
    assert {r["messages"] for r in learning.spam_scores(messages).collect()} == {2}
    assert seen.value == 40
