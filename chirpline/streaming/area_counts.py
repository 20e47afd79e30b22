"""Streaming job: live statuses per named area and ten minutes, to see where something is going on.

Each micro-batch adds the statuses that no earlier one held, however late they arrive, as
counts per area, window and user (:mod:`chirpline.streaming.batch_loads`).  The counts per area
and window are a view that adds these up, so they are exact at any moment, users included.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from chirpline.operators.areas import statuses_in_areas
from chirpline.plans.tables import DEFAULT_DATABASE, ensure_database
from chirpline.session import get_session
from chirpline.sources.tables import distinct_statuses
from chirpline.streaming.batch_loads import start_loading, unseen
from chirpline.streaming.ingest import read_status_stream

AREA_COUNTS = "area_counts"
AREA_POSTS = "area_posts"
SEEN_STATUSES = "seen_statuses"


def start_area_counts(spark: SparkSession, statuses: DataFrame, areas: DataFrame, checkpoint: str, database: str = DEFAULT_DATABASE,
                      minutes: int = 10, every: str | None = "1 minute") -> StreamingQuery:
    """Start the job; :func:`area_counts` reads the counts.  Without ``every`` it takes what there is now and ends."""
    ensure_database(spark, database)

    def new_statuses(batch: DataFrame) -> DataFrame:
        return unseen(distinct_statuses(batch), "status_id", "created_at", database, SEEN_STATUSES)

    def tables(new: DataFrame) -> dict[str, DataFrame]:
        window = F.window("created_at", f"{int(minutes)} minutes")["start"].alias("window_start")
        located = statuses_in_areas(new, areas).select("area_id", window, F.col("user.screen_name").alias("screen_name"))
        return {
            AREA_POSTS: located.groupBy("area_id", "window_start", "screen_name").agg(F.count("*").alias("statuses")),
            SEEN_STATUSES: new.select("status_id", "hour"),
        }

    return start_loading(statuses, checkpoint, database, new_statuses, tables, SEEN_STATUSES, every)


def area_counts(spark: SparkSession, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Statuses and distinct users per area and window, as far as the stream has come."""
    spark.sql(
        f"CREATE VIEW IF NOT EXISTS {database}.{AREA_COUNTS} AS SELECT area_id, window_start, sum(statuses) AS statuses, "
        f"count(DISTINCT screen_name) AS users FROM {database}.{AREA_POSTS} GROUP BY area_id, window_start"
    )
    return spark.table(f"{database}.{AREA_COUNTS}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="chirpline-area-counts", description="Count live statuses per area and ten minutes.")
    parser.add_argument("statuses", help="folder of landed statuses")
    parser.add_argument("areas", help="Parquet table of named areas")
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--database", default=DEFAULT_DATABASE)
    parser.add_argument("--minutes", type=int, default=10)
    args = parser.parse_args(argv)
    spark = get_session("chirpline-area-counts")
    statuses, areas = read_status_stream(spark, args.statuses), spark.read.parquet(args.areas)
    start_area_counts(spark, statuses, areas, args.checkpoint, args.database, args.minutes).awaitTermination()


if __name__ == "__main__":
    main()
