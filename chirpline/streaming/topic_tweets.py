"""Streaming job: the message topic into the typed tweet table, beside the archive.

Messages that cannot be decoded go to a quarantine with their reason.  However often a message
is delivered, its first delivery decides and it is taken in once
(:mod:`chirpline.streaming.batch_loads`); every delivery has the same time of publishing.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from chirpline.functions.javanum import table_time
from chirpline.operators import messages as M
from chirpline.plans.tables import DEFAULT_DATABASE, LOADED_TABLE
from chirpline.session import get_session
from chirpline.streaming.batch_loads import start_loading, unseen

MESSAGE_QUARANTINE = "message_quarantine"
SEEN_TABLE = "seen_messages"


def as_tweets(decoded: DataFrame) -> DataFrame:
    """Decoded messages with the columns of the tweet table; what a message cannot tell is null."""
    return decoded.select(
        F.col("message_id").cast("string").alias("key"), F.lit(None).cast("bigint").alias("tweetid"), F.col("tweet").alias("content"), "usr",
        table_time(F.col("tstamp")).alias("tstamp"),
        F.struct(F.col("lon").alias("longitude"), F.col("lat").alias("latitude"), "geolocated").alias("location"),
        F.col("lang").alias("language"), F.col("place_name").alias("place"),
        F.lit(None).cast("bigint").alias("favourites"), F.lit(None).cast("double").alias("sentiment"),
    )


def start_topic_to_tweets(spark: SparkSession, envelopes: DataFrame, checkpoint: str, database: str = DEFAULT_DATABASE,
                          every: str | None = "5 minutes") -> StreamingQuery:
    """Start the job; without ``every`` it takes what the topic holds now and ends."""

    def decode_new(batch: DataFrame) -> DataFrame:
        return M.decode(unseen(M.first_deliveries(batch), "message_id", "publish_time", database, SEEN_TABLE), keep=["hour"])

    def tables(messages: DataFrame) -> dict[str, DataFrame]:
        return {
            LOADED_TABLE: as_tweets(M.decoded(messages)),
            MESSAGE_QUARANTINE: M.quarantined(messages),
            SEEN_TABLE: messages.select("message_id", "hour"),
        }

    return start_loading(envelopes, checkpoint, database, decode_new, tables, SEEN_TABLE, every)


def main(argv: list[str] | None = None) -> None:
    from chirpline.streaming.popular_hashtags import read_envelope_stream

    parser = argparse.ArgumentParser(prog="chirpline-topic-tweets", description="Append the message topic to the tweet table.")
    parser.add_argument("topic", help="folder of landed envelope files")
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--database", default=DEFAULT_DATABASE)
    parser.add_argument("--every", default="5 minutes", help="time between loads")
    args = parser.parse_args(argv)
    spark = get_session("chirpline-topic-tweets")
    start_topic_to_tweets(spark, read_envelope_stream(spark, args.topic), args.checkpoint, args.database, args.every).awaitTermination()


if __name__ == "__main__":
    main()
