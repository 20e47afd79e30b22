"""The four archive batch jobs, file to file, plus loads of files into the tweet tables.

Each job has a pure transform (lines in, DataFrame out), a ``run_*`` function that
reads text files by glob and writes unordered, headerless text shards, and a
report form over the ``archive_lines`` table.  Run from the command line with::

    spark-submit -m chirpline.plans.batch_jobs tweets-per-user 'in/*.psv' out/
    python -m chirpline.plans.batch_jobs active-users 'in/*.psv' out/ --min-tweets 2
    python -m chirpline.plans.batch_jobs remove-duplicates 'in/*.psv' out/
    python -m chirpline.plans.batch_jobs convert-to-json 'in/*.psv' out/
    python -m chirpline.plans.batch_jobs archive-to-table 'in/*.psv' bqdemo
    python -m chirpline.plans.batch_jobs load-new-files 'in/*.json' bqdemo
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession, functions as F

from chirpline.functions.javanum import table_time
from chirpline.operators import archive as A
from chirpline.operators.counting import count_by, filter_min_count, format_pairs
from chirpline.plans.tables import DEFAULT_DATABASE, LOADED_TABLE, append_load, load_new_files, rows_of_load
from chirpline.schemas import TWEET_TABLE
from chirpline.session import get_session, keep_table, use_utc
from chirpline.sources.tables import archive_lines
from chirpline.sources.text import read_lines, read_numbered_lines, write_lines


# ---- transforms -------------------------------------------------------------

def tweets_per_user(lines: DataFrame) -> DataFrame:
    """Raw lines per user (lines with at least four fields; repeats and bad lines count)."""
    return count_by(A.extract_users(lines), "usr")


def active_users(lines: DataFrame, min_tweets: int = 2) -> DataFrame:
    """Users with at least ``min_tweets`` raw lines."""
    return filter_min_count(tweets_per_user(lines), min_tweets)


def remove_duplicates(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One line per duplicate key (the smallest), and the keyless lines as rejects.

    The survivor is a min-aggregate per key: partial per task, then final after one
    exchange, so a key with millions of copies is reduced before the shuffle.
    Running it again on its own output returns the same lines.
    """
    keyed = A.derive_dedup_key(lines)
    kept = keyed.where(F.col("dedup_key").isNotNull()).groupBy("dedup_key").agg(F.min("value").alias("value"))
    rejects = keyed.where(F.col("dedup_key").isNull()).drop("dedup_key")
    return kept, rejects


def convert_to_json(lines: DataFrame, keep: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Kept tweets as flat typed columns, and rejected lines with the failing field.

    A map-only job: no shuffle.
    """
    parsed = A.parse_tweets(lines, keep=keep)
    kept = A.kept_tweets(parsed).select(*(keep or []), *[c for c in A.FLAT_TWEET_COLUMNS if c not in (keep or [])])
    rejects = A.rejected_lines(parsed).select(*(keep or []), "value", F.col("reject_reason").alias("reason"))
    return kept, rejects


def tweet_json_text(kept: DataFrame) -> DataFrame:
    """One JSON object per tweet: ten fields in archive order, location nested.

    Sentiment stays a 32-bit float, so it prints as its shortest float text (0.1).
    """
    return A.nest_location(kept).select(F.to_json(F.struct("*")).alias("value"))


def type_for_table(kept: DataFrame, keep: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Type converter output for the tweet table; rows it cannot hold go to a quarantine.

    ``tstamp`` must be a valid table time; longitude, latitude and sentiment must be
    finite.  Sentiment is read back from its shortest float text, so 0.1 stays 0.1.
    """
    keep = keep or []
    ts = table_time(F.col("tstamp"))
    sentiment = F.col("sentiment").cast("string").cast("double")

    def finite(c):
        return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))

    reason = (
        F.when(ts.isNull(), F.lit("tstamp"))
        .when(~finite(F.col("longitude")), F.lit("longitude"))
        .when(~finite(F.col("latitude")), F.lit("latitude"))
        .when(~finite(sentiment), F.lit("sentiment"))
    )
    typed = kept.select(
        *keep,
        "key", "tweetid", "content", "usr", ts.alias("tstamp"),
        F.struct("longitude", "latitude", "geolocated").alias("location"),
        "language", "place", F.col("favourites").cast("bigint").alias("favourites"),
        sentiment.alias("sentiment"),
        reason.alias("reason"),
    )
    loaded = typed.where(F.col("reason").isNull()).select(*[f.name for f in TWEET_TABLE.fields])
    quarantine = typed.where(F.col("reason").isNotNull()).select(*keep, "reason")
    return loaded, quarantine


# ---- file-to-file jobs --------------------------------------------------------

def run_tweets_per_user(spark: SparkSession, input_glob: str, output_dir: str) -> None:
    write_lines(format_pairs(tweets_per_user(read_lines(spark, input_glob))), output_dir)


def run_active_users(spark: SparkSession, input_glob: str, output_dir: str, min_tweets: int = 2) -> None:
    write_lines(format_pairs(active_users(read_lines(spark, input_glob), min_tweets)), output_dir)


def run_remove_duplicates(spark: SparkSession, input_glob: str, output_dir: str, rejects_dir: str | None = None) -> None:
    kept, rejects = remove_duplicates(read_lines(spark, input_glob))
    write_lines(kept.select("value"), output_dir)
    write_lines(rejects.select("value"), rejects_dir or output_dir.rstrip("/") + "_rejects")


def run_convert_to_json(spark: SparkSession, input_glob: str, output_dir: str, rejects_dir: str | None = None) -> None:
    kept, rejects = convert_to_json(read_numbered_lines(spark, input_glob), keep=["source_file", "line_no"])
    write_lines(tweet_json_text(kept), output_dir)
    rejects.write.mode("errorifexists").json(rejects_dir or output_dir.rstrip("/") + "_rejects")


def archive_to_table(spark: SparkSession, lines: DataFrame, database: str = DEFAULT_DATABASE) -> str:
    """Convert raw archive lines and append them to the tweet table in one load; returns its id.

    Rows the table cannot hold go to ``archive_quarantine`` and lines the converter
    rejects to ``archive_rejects``, each with file, line number and reason.
    """
    use_utc(spark)
    origin = ["source_file", "line_no"]
    parsed = keep_table(A.parse_tweets(lines, keep=origin))
    loaded, quarantine = type_for_table(A.kept_tweets(parsed), keep=origin)
    rejects = A.rejected_lines(parsed).select(*origin, "value", F.col("reject_reason").alias("reason"))
    return append_load(spark, database, {LOADED_TABLE: loaded, "archive_quarantine": quarantine, "archive_rejects": rejects})


# ---- reports over the archive table -------------------------------------------

def tweets_per_user_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tweets_per_user(archive_lines(spark, data_dir))


def active_users_job(spark: SparkSession, data_dir: str, min_tweets: int = 2) -> DataFrame:
    return active_users(archive_lines(spark, data_dir), min_tweets)


def remove_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return remove_duplicates(archive_lines(spark, data_dir))[0]


def convert_to_json_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return convert_to_json(archive_lines(spark, data_dir))[0]


def archive_to_tweet_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive into the typed tweet table and return the loaded rows."""
    return rows_of_load(spark, archive_to_table(spark, archive_lines(spark, data_dir)))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="chirpline-batch", description=__doc__.split("\n")[0])
    to_files = {"tweets-per-user": run_tweets_per_user, "active-users": run_active_users,
                "remove-duplicates": run_remove_duplicates, "convert-to-json": run_convert_to_json}
    to_tables = {"archive-to-table": archive_to_table, "load-new-files": load_new_files}
    parser.add_argument("job", choices=[*to_files, *to_tables])
    parser.add_argument("input_glob")
    parser.add_argument("output", help="a new folder, or the namespace of the tweet tables")
    parser.add_argument("--min-tweets", type=int, default=2)
    args = parser.parse_args(argv)
    spark = get_session(f"chirpline-{args.job}")
    if args.job in to_tables:
        to_tables[args.job](spark, read_numbered_lines(spark, args.input_glob), args.output)
    else:
        options = {"min_tweets": args.min_tweets} if args.job == "active-users" else {}
        to_files[args.job](spark, args.input_glob, args.output, **options)


if __name__ == "__main__":
    main()
