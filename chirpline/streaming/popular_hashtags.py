"""Streaming job: the top hashtags of each event-time window of the message topic.

Two queries share the work.  The first decodes every delivery once and appends it to a table
of messages, the undecodable ones with their reason and payload::

    envelopes --> decode (strict) --> <table>_messages, and <table>_quarantine as a view of it

The second reads that table as it grows::

    messages --watermark(publish_time)--> first delivery per message                [stateful]
      --> drop undecodable messages and spam --> explode hashtags
      --> windows that the message was received in time for
      --> count per (window, hashtag)                                       [stateful, append]
      --> foreachBatch: top-N per window, stamp, idempotent write

The lateness rule is stated on the consumer clock (``received_at``), so the result
equals the batch report over the same envelopes.  The watermark trails publish time
by the window, the delay and a margin; it only decides when a window is final and when
state is dropped, never which rows count.  No message is too late for the quarantine.
Append mode emits every window exactly once, after it closes; the ranking runs in
``foreachBatch`` because all rows of a closed window arrive in one micro-batch.

Writes are idempotent: the table is partitioned by the window stamp and written with
dynamic partition overwrite, and the file sink writes one folder per window the same
way, so a micro-batch replayed after a failure rewrites rather than adds rows.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from chirpline.operators import messages as M
from chirpline.operators import windows as W
from chirpline.schemas import ENVELOPE, HASHTAG_COUNT
from chirpline.session import use_utc

DEFAULT_TABLE = "popular_hashtags"
#: Columns of the table of decoded deliveries; only undecodable ones have a reason and keep their payload.
MESSAGES = (
    "message_id BIGINT, publish_time TIMESTAMP, received_at TIMESTAMP, usr STRING, hashtags ARRAY<STRING>, reason STRING, payload BINARY"
)


def read_envelope_stream(spark: SparkSession, source: str, fmt: str = "parquet",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """The message topic as a stream of envelopes, from landed envelope files.

    On a cluster with a broker, ``spark.readStream.format("kafka")`` gives the same
    columns (``value`` as payload, ``timestamp`` as publish time).
    """
    use_utc(spark)
    reader = spark.readStream.schema(ENVELOPE).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(source)


def start_decoding(spark: SparkSession, envelopes: DataFrame, checkpoint: str, table: str, messages_dir: str,
                   available_now: bool = False, tasks: int | None = None) -> StreamingQuery:
    """Decode every delivery into ``messages_dir``, registered as ``<table>_messages`` and ``<table>_quarantine``.

    The quarantine has one row per message whose first delivery cannot be decoded.  A session
    that has read either before sees later rows after ``REFRESH TABLE <table>_messages``.
    ``tasks`` share each batch; by default as many as Spark's default parallelism, which does not
    follow the size of the data and may be below the cluster's cores.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table}_messages ({MESSAGES}) USING parquet LOCATION '{messages_dir}'")
    spark.sql(f"""
        CREATE VIEW IF NOT EXISTS {table}_quarantine AS
        SELECT message_id, first.publish_time, first.received_at, first.payload, first.reason
        FROM (SELECT message_id, min(struct(received_at, publish_time, reason, payload)) AS first FROM {table}_messages GROUP BY message_id)
        WHERE first.reason IS NOT NULL
    """)
    rejected = F.col("reason").isNotNull()
    # A batch may be a single file, so its rows are dealt out before the costly decoding.
    decoded = M.decode(envelopes.repartition(tasks or spark.sparkContext.defaultParallelism)).select(
        "message_id", "publish_time", "received_at", "usr", "hashtags", "reason", F.when(rejected, F.col("payload")).alias("payload")
    )
    writer = decoded.writeStream.format("parquet").option("path", messages_dir).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def windowed_hashtag_counts(messages: DataFrame, length_min: float = 1, slide_min: float = 1,
                            delay_seconds: int = 0, prefix: str = M.SPAM_PREFIX,
                            margin_seconds: int = 60) -> DataFrame:
    """Streaming counts per (``window_start``, ``window_end``, ``hashtag``), emitted once per closed window.

    ``messages`` is a stream of decoded deliveries.  A message may arrive until its window's
    end plus the delay, so it is kept for the window's whole length, the delay and a margin
    behind the newest message.  By then the smallest ``received_at`` tells its first delivery.
    """
    length, slide = int(round(length_min * 60)), int(round(slide_min * 60))
    # Windows consist of whole panes, so a message's pane stands for its publish time.
    pane = F.window("publish_time", f"{math.gcd(length, slide)} seconds").alias("pane")
    first = (
        messages.withWatermark("publish_time", f"{length + int(delay_seconds) + int(margin_seconds)} seconds")
        .groupBy(pane, "message_id").agg(F.min(F.struct("received_at", "reason", "usr", "hashtags")).alias("first"))
        .select("pane", "first.*")
    )
    tags = M.explode_hashtags(M.filter_spam_users(M.decoded(first), prefix), "pane", "received_at")
    windows = F.window(F.window_time("pane"), f"{max(length, slide)} seconds", f"{slide} seconds")
    end = F.col("window.start") + F.expr(f"INTERVAL {length} SECONDS")
    in_time = F.col("received_at") <= end + F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")
    counts = tags.withColumn("window", windows).where((F.col("pane.start") < end) & in_time).groupBy("window", "hashtag").count()
    return counts.select(F.col("window.start").alias("window_start"), end.alias("window_end"), "hashtag", "count")


def create_result_table(spark: SparkSession, table: str, location: str | None = None) -> None:
    """The result table: all columns required, one partition per window stamp."""
    if spark.catalog.tableExists(table):
        return
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(
        f"CREATE TABLE {table} (hashtag STRING NOT NULL, `count` BIGINT NOT NULL, `timestamp` TIMESTAMP NOT NULL) "
        f"USING parquet PARTITIONED BY (`timestamp`){where}"
    )


def _require_non_null(rows: DataFrame) -> DataFrame:
    check = F.when(
        F.col("hashtag").isNull() | F.col("count").isNull() | F.col("timestamp").isNull(),
        F.raise_error(F.lit("popular hashtags: a required column is null")).cast("boolean"),
    ).otherwise(F.lit(True))
    return rows.where(check)


def table_writer(table: str, n: int):
    """foreachBatch callback: rank each closed window and overwrite its partition."""

    def write(batch: DataFrame, batch_id: int) -> None:
        top = W.stamp_hashtag_counts(W.top_n_per_window(batch, n))
        rows = _require_non_null(top).select(*[f.name for f in HASHTAG_COUNT.fields])
        rows.sparkSession.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        rows.write.insertInto(table, overwrite=True)

    return write


def files_writer(output_dir: str, n: int, prefix: str = "part"):
    """foreachBatch callback: one folder per closed window with one file of ``hashtag,count,time`` lines.

    Lines stand by count, highest first, then by hashtag.  A batch that runs again replaces
    the files of its windows.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = W.format_hashtag_counts(W.top_n_per_window(batch, n)).withColumn("window", W.window_label(prefix))
        # Spark writes rows in this order, as it begins with the folders.
        ordered = lines.repartition("window").sortWithinPartitions("window", F.desc("count"), "hashtag")
        (
            ordered.select("window", "line")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("window")
            .text(output_dir)
        )

    return write


def read_window_files(spark: SparkSession, output_dir: str) -> DataFrame:
    """The lines of the files that :func:`files_writer` wrote: ``folder``, ``line_no`` from 1, ``line`` and ``count``.

    A hashtag may hold line breaks, so a line ends where its count and time do.
    """
    files = spark.read.text(output_dir, wholetext=True, recursiveFileLookup=True)
    folder = F.element_at(F.split("_metadata.file_path", "/"), -2)
    lines = F.regexp_extract_all("value", F.lit(r"(?s)(.*?,[0-9]+,\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ)\n"), 1)
    return files.select(folder.alias("folder"), F.posexplode(lines).alias("at", "line")).select(
        "folder", (F.col("at") + 1).cast("bigint").alias("line_no"), "line", F.element_at(F.split("line", ","), -2).cast("bigint").alias("count")
    )


def start_popular_hashtags(
    spark: SparkSession,
    envelopes: DataFrame,
    checkpoint: str,
    table: str = DEFAULT_TABLE,
    output_dir: str | None = None,
    length_min: float = 1,
    slide_min: float = 1,
    n: int = 10,
    delay_seconds: int = 0,
    prefix: str = M.SPAM_PREFIX,
    table_location: str | None = None,
    available_now: bool = False,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start the job: results go to ``table`` (created if absent) or, if given, ``output_dir`` files.

    Decoded and undecodable messages go to ``<table>_messages`` and ``<table>_quarantine`` in
    any case.  The returned query counts; with ``available_now`` all messages are decoded
    before it starts, otherwise decoding goes on beside it.

    ``state_partitions`` fixes the number of state-store partitions for a new
    checkpoint (a restarted query keeps the number it was started with); size it to
    the cluster's cores and the messages of a window, as state is kept per partition.  As
    many tasks decode a batch.
    """
    if state_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(int(state_partitions)))
    messages_dir = os.path.join(checkpoint, "messages")
    decoding = start_decoding(spark, envelopes, os.path.join(checkpoint, "decoding"), table, messages_dir, available_now, state_partitions)
    if available_now:
        decoding.awaitTermination()
        spark.catalog.refreshTable(f"{table}_messages")
    counts = windowed_hashtag_counts(spark.readStream.schema(MESSAGES).parquet(messages_dir), length_min, slide_min, delay_seconds, prefix)
    if output_dir:
        sink = files_writer(output_dir, n)
    else:
        create_result_table(spark, table, table_location)
        sink = table_writer(table, n)
    writer = counts.writeStream.outputMode("append").option("checkpointLocation", os.path.join(checkpoint, "counting")).foreachBatch(sink)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def main(argv: list[str] | None = None) -> None:
    import argparse

    from chirpline.session import get_session

    parser = argparse.ArgumentParser(prog="chirpline-popular-hashtags", description="Top hashtags per window.")
    parser.add_argument("--topic", default="tweets", help="folder of landed envelope files")
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--minutes", type=float, default=1)
    parser.add_argument("--slide-minutes", type=float, default=1)
    parser.add_argument("--n", type=int, default=10)
    parser.add_argument("--table", default=DEFAULT_TABLE)
    parser.add_argument("--output-dir", default=None)
    args = parser.parse_args(argv)
    spark = get_session("chirpline-popular-hashtags")
    envelopes = read_envelope_stream(spark, args.topic)
    start_popular_hashtags(
        spark, envelopes, args.checkpoint, table=args.table, output_dir=args.output_dir,
        length_min=args.minutes, slide_min=args.slide_minutes, n=args.n,
    )
    # Either query's failure ends the job.
    spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
