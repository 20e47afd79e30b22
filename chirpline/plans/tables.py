"""Defining, loading, querying and appending to tweet tables.

Tables live in Spark's catalog.  Loads validate every line and every column with
the strict rules of :mod:`chirpline.operators.tweet_json`, so a table never holds a
row the declared schema cannot carry.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from chirpline.operators import tweet_json as TJ
from chirpline.operators.counting import count_non_null_by, top_k
from chirpline.schemas import EXCERPT
from chirpline.session import keep_table, scratch_path, use_utc
from chirpline.sources.tables import tweet_json_lines

DEFAULT_DATABASE = "bqdemo"
LOADED_TABLE = "tweets_loaded"
QUARANTINE_TABLE = "tweets_quarantine"
LEDGER_TABLE = "tweet_file_ledger"  # lines loaded and quarantined, per file
LOADS_TABLE = "finished_loads"
LOAD = "load_id string, origin string, loaded_on date, tables array<string>"
USER_COUNTS = "user_daily_counts"
USER_COUNT_CHANGES = "user_count_changes"
COUNTED_LOADS = "counted_loads"


def ensure_database(spark: SparkSession, name: str) -> None:
    """Create namespace ``name`` if absent.

    It gets a folder of its own below the checkpoint root: a session without a metastore
    forgets its tables, and their files would be in the way of the next session's.
    """
    if not spark.catalog.databaseExists(name):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{scratch_path(spark, name)}'")


def create_table(spark: SparkSession, name: str, schema, required: bool = False) -> None:
    """Create an empty managed Parquet table with ``schema`` if it does not exist.

    With ``required`` every column is declared NOT NULL; Parquet tables do not
    enforce that, so writers check it themselves.
    """
    if spark.catalog.tableExists(name):
        return
    ddl = ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}{' NOT NULL' if required else ''}" for f in schema.fields
    )
    spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet")


def append_by_name(df: DataFrame, name: str) -> None:
    """Append rows to an existing table, matching columns by name (never by position)."""
    target = df.sparkSession.table(name)
    df.select(*[F.col(c).cast(target.schema[c].dataType) for c in target.columns]).write.insertInto(name)


def scan_ndjson_view(spark: SparkSession, name: str, lines: DataFrame) -> DataFrame:
    """Register valid JSON tweet lines as temporary view ``name`` under the declared schema.

    ``lines`` holds one JSON text per row (``value``), for example
    ``spark.read.text(globs)``.  Invalid lines never reach the view.
    """
    typed = TJ.valid_rows(TJ.type_tweet_lines(lines), TJ.TWEET_COLUMNS)
    typed.createOrReplaceTempView(name)
    return spark.table(name)


def adhoc_excerpts(spark: SparkSession, lines: DataFrame, limit: int = 10, view: str = "tweets") -> DataFrame:
    """Any ``limit`` excerpts through a temporary view; the view is dropped afterwards."""
    use_utc(spark)
    scan_ndjson_view(spark, view, lines)
    try:
        return spark.sql(f"SELECT usr, tstamp, content FROM {view} LIMIT {int(limit)}")
    finally:
        spark.catalog.dropTempView(view)


def adhoc_excerpt_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten excerpts of the JSON tweet lines, queried in place through a temporary view."""
    return adhoc_excerpts(spark, tweet_json_lines(spark, data_dir).select("value"))


def create_external_table(spark: SparkSession, name: str, glob: str) -> None:
    """Register ``name`` over the JSON files matched by ``glob``; files are read at query time.

    The table is a view of the files' text, so it holds exactly the lines that a load
    accepts, and later queries see files added since.  Dropping it leaves the files.
    """
    path = glob.replace("`", "``")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {TJ.strict_select(f'text.`{path}`')}")


def external_excerpts(spark: SparkSession, glob: str, database: str = DEFAULT_DATABASE,
                      table: str = "tweets_external", limit: int = 10) -> DataFrame:
    """Create the namespace if absent and the external table, then query ``limit`` excerpts."""
    use_utc(spark)
    ensure_database(spark, database)
    create_external_table(spark, f"{database}.{table}", glob)
    return spark.sql(f"SELECT usr, tstamp, content FROM {database}.{table} LIMIT {int(limit)}")


def _stored(database: str, name: str) -> str:
    return f"{database}.{name}_by_load"


def append_load(spark: SparkSession, database: str, parts: dict[str, DataFrame], origin: str = "",
                partition_by: dict[str, str] | None = None) -> str:
    """Append rows to several tables as one load and return the load's id.

    The rows go to managed tables that also hold each row's load.  The load's id enters the
    list of finished loads last, in one file.  The tables' own names stand for views of the
    rows of listed loads, so a load that fails midway shows in none of them.

    Tables are partitioned by the day of loading, or by the column that ``partition_by``
    names for them.
    """
    ensure_database(spark, database)
    load_id = uuid.uuid4().hex
    today = spark.range(1).select(F.current_date()).first()[0]
    _create_by_load(spark, f"{database}.{LOADS_TABLE}", LOAD)
    for name, rows in parts.items():
        partition = (partition_by or {}).get(name, "loaded_on")
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
        _create_by_load(spark, _stored(database, name), f"{columns}, load_id string" + ", loaded_on date" * (partition == "loaded_on"), partition)
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS {database}.{name} AS SELECT {', '.join(f'`{c}`' for c in rows.columns)} "
            f"FROM {_stored(database, name)} WHERE load_id IN (SELECT load_id FROM {database}.{LOADS_TABLE})"
        )
    for name, rows in parts.items():
        append_by_name(rows.withColumns({"load_id": F.lit(load_id), "loaded_on": F.lit(today)}), _stored(database, name))
    entry = spark.createDataFrame([(load_id, origin, today, list(parts))], LOAD)
    append_by_name(entry.coalesce(1), f"{database}.{LOADS_TABLE}")
    return load_id


def _create_by_load(spark: SparkSession, name: str, columns: str, partition: str | None = None) -> None:
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet" + (f" PARTITIONED BY ({partition})" if partition else ""))


def see_new_loads(spark: SparkSession, database: str, names: list[str]) -> None:
    """Let ``spark`` see loads that another session, such as a stream's own, has finished in the meantime."""
    for name in [_stored(database, n) for n in names] + [f"{database}.{LOADS_TABLE}"]:
        spark.catalog.refreshTable(name)


def load_of(spark: SparkSession, origin: str, database: str = DEFAULT_DATABASE) -> str | None:
    """The id of a finished load from ``origin``, if there is one."""
    if not spark.catalog.tableExists(f"{database}.{LOADS_TABLE}"):
        return None
    found = spark.table(f"{database}.{LOADS_TABLE}").where(F.col("origin") == origin).first()
    return found and found["load_id"]


def rows_of_load(spark: SparkSession, load_id: str, name: str = LOADED_TABLE, database: str = DEFAULT_DATABASE) -> DataFrame:
    """The rows that one load appended to ``name``."""
    columns = spark.table(f"{database}.{name}").columns
    return spark.table(_stored(database, name)).where(F.col("load_id") == load_id).select(*columns)


def load_tweets(spark: SparkSession, lines: DataFrame, database: str = DEFAULT_DATABASE) -> str:
    """Bulk-load JSON tweet lines: all lines valid, or nothing appended.

    Validation runs inside the write itself: an invalid line fails the job before
    commit, so the table is untouched, and the error names the line.
    """
    use_utc(spark)
    return append_load(spark, database, {LOADED_TABLE: TJ.all_or_nothing(TJ.type_tweet_lines(lines), TJ.TWEET_COLUMNS)})


def load_tweets_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON tweet lines and return the appended rows; fails, appending nothing, if any line is invalid."""
    return rows_of_load(spark, load_tweets(spark, tweet_json_lines(spark, data_dir)))


def load_with_quarantine(spark: SparkSession, lines: DataFrame, database: str = DEFAULT_DATABASE, origin: str = "") -> str:
    """Load valid JSON tweet lines, quarantine invalid ones with a reason, and enter each file in the ledger.

    ``lines`` has ``source_file``, ``line_no`` and ``value``.  The lines are validated once
    into a staged copy that all three tables are written from, so they agree line for line.
    """
    use_utc(spark)
    staged = keep_table(TJ.type_tweet_lines(lines, keep=["source_file", "line_no"]))
    ledger = staged.groupBy("source_file").agg(
        F.count_if(F.col("reason").isNull()).alias("loaded_lines"), F.count("reason").alias("quarantined_lines")
    )
    return append_load(spark, database, {
        LOADED_TABLE: TJ.valid_rows(staged, TJ.TWEET_COLUMNS),
        QUARANTINE_TABLE: TJ.invalid_rows(staged).select("source_file", "line_no", F.col("line").alias("value"), "reason"),
        LEDGER_TABLE: ledger,
    }, origin)


def load_tweets_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid JSON tweet lines, quarantine the others, and return the appended rows."""
    return rows_of_load(spark, load_with_quarantine(spark, tweet_json_lines(spark, data_dir)))


def load_new_files(spark: SparkSession, lines: DataFrame, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Load the lines of those files that no earlier load has entered in the ledger; returns the ledger."""
    if spark.catalog.tableExists(f"{database}.{LEDGER_TABLE}"):
        lines = lines.join(spark.table(f"{database}.{LEDGER_TABLE}"), "source_file", "left_anti")
    load_with_quarantine(spark, lines, database)
    return spark.table(f"{database}.{LEDGER_TABLE}")


def update_user_counts(spark: SparkSession, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Bring the tweets per user and day up to date with the tweet table, and return them.

    Only loads that no earlier update has counted are read.  What they add goes to a table
    of changes, together with the ids of these loads, as one load; the counts are a view that
    adds the changes up.  So an update shows whole or not at all, and one that failed midway
    is simply run again.  Updates must not run at the same time.  Tweets without a user or
    time don't count.
    """
    use_utc(spark)
    loads = spark.table(f"{database}.{LOADS_TABLE}").where(F.array_contains("tables", LOADED_TABLE))
    if spark.catalog.tableExists(f"{database}.{COUNTED_LOADS}"):
        loads = loads.join(spark.table(f"{database}.{COUNTED_LOADS}"), F.col("load_id") == F.col("counted_load"), "left_anti")
    new = loads.select("load_id", "loaded_on").collect()
    if new:
        of_new = F.col("loaded_on").isin({r["loaded_on"] for r in new}) & F.col("load_id").isin([r["load_id"] for r in new])
        tweets = spark.table(_stored(database, LOADED_TABLE)).where(of_new & F.col("usr").isNotNull() & F.col("tstamp").isNotNull())
        append_load(spark, database, {
            USER_COUNT_CHANGES: tweets.groupBy("usr", F.to_date("tstamp").alias("day")).agg(F.count("*").alias("tweets")),
            COUNTED_LOADS: spark.createDataFrame([(r["load_id"],) for r in new], "counted_load string"),
        })
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS {database}.{USER_COUNTS} AS "
            f"SELECT usr, day, sum(tweets) AS tweets FROM {database}.{USER_COUNT_CHANGES} GROUP BY usr, day"
        )
    return spark.table(f"{database}.{USER_COUNTS}")


def loaded_rows(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """The typed tweet table's rows of ``data_dir``, loaded first unless a load of the same files exists.

    Files are the same if their paths, sizes and times of change are.
    """
    use_utc(spark)
    lines = tweet_json_lines(spark, data_dir)
    files = lines.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    state = files.agg(F.count("*"), F.bit_xor(F.xxhash64(*files.columns))).first()
    origin = f"{data_dir} {state[0]} {state[1]}"
    load_id = load_of(spark, origin, database) or load_with_quarantine(spark, lines, database, origin)
    return rows_of_load(spark, load_id, database=database)


def tweet_json_rejects_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid JSON tweet lines per first failing rule, with one example (the smallest)."""
    typed = TJ.type_tweet_lines(tweet_json_lines(spark, data_dir))
    return (
        TJ.invalid_rows(typed)
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("lines"), F.min("line").alias("sample_line"))
    )


def loaded_daily_language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded tweets per UTC day and language (null language is its own group)."""
    return (
        loaded_rows(spark, data_dir)
        .where(F.col("tstamp").isNotNull())
        .groupBy(F.to_date("tstamp").alias("day"), "language")
        .agg(F.count(F.lit(1)).alias("tweets"), F.countDistinct("usr").alias("users"))
    )


def tweets_per_user_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL ``COUNT(usr) GROUP BY usr`` over the loaded rows: a null user counts 0."""
    return count_non_null_by(loaded_rows(spark, data_dir).select("usr"), "usr")


def top_users_loaded(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` users with the most loaded tweets, by the SQL COUNT rule."""
    return top_k(tweets_per_user_loaded(spark, data_dir), k, "count", "usr")


def user_tweets(spark: SparkSession, tweets: DataFrame, usr: str, limit: int = 10) -> DataFrame:
    """Up to ``limit`` excerpts of one user's tweets; ``usr`` is bound as a typed parameter."""
    return spark.sql(
        "SELECT usr, tstamp, content FROM {tweets} WHERE usr = :usr LIMIT :lim",
        args={"usr": usr, "lim": int(limit)},
        tweets=tweets,
    )


def user_tweets_by_parameter(spark: SparkSession, data_dir: str, usr: str = "hotdesk_bulletin_7") -> DataFrame:
    """Up to ten excerpts of ``usr``'s loaded tweets (exact, case-sensitive match)."""
    return user_tweets(spark, loaded_rows(spark, data_dir), usr)


def write_query_result(df: DataFrame, name: str, schema=EXCERPT) -> DataFrame:
    """Store ``df`` in destination table ``name`` with a declared schema.

    The destination must be absent or empty; otherwise nothing is written and the
    call fails.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(name) and not spark.table(name).isEmpty():
        raise RuntimeError(f"destination table {name} already holds rows")
    create_table(spark, name, schema)
    append_by_name(df.to(schema), name)
    return spark.table(name)


def save_excerpt_results(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE,
                         table: str = "myresults", limit: int = 10) -> DataFrame:
    """Store ten excerpts of the loaded tweets in ``database.table`` and return its rows."""
    use_utc(spark)
    ensure_database(spark, database)
    source = loaded_rows(spark, data_dir).select("usr", "tstamp", "content").limit(limit)
    return write_query_result(source, f"{database}.{table}")


def insert_rows(spark: SparkSession, lines: DataFrame, name: str) -> DataFrame:
    """Append JSON excerpt lines to table ``name`` by column name, all lines or none; returns the appended rows."""
    use_utc(spark)
    rows = keep_table(TJ.all_or_nothing(TJ.type_excerpt_lines(lines), TJ.EXCERPT_COLUMNS))
    append_by_name(rows, name)
    return rows
