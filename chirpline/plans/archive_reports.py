"""Reports over the raw pipe-delimited tweet archive.

Each report takes the folder holding the ``archive_lines`` table and returns a
DataFrame.  All of them parse lines with the converter's rules
(:func:`chirpline.operators.archive.parse_tweets`), so a report never sees a line
the converter would reject.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from chirpline.functions.pinning import pin
from chirpline.operators import archive as A
from chirpline.operators.counting import count_by, top_k
from chirpline.sources.tables import archive_lines


def parsed_archive(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    """Every archive line parsed, kept and rejected alike."""
    return A.parse_tweets(archive_lines(spark, data_dir), keep=keep)


def kept_archive(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    """The tweets the converter keeps, repeats included."""
    return A.kept_tweets(parsed_archive(spark, data_dir, keep))


def archive_top_users(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` users with the most kept tweets (duplicates not removed)."""
    counts = count_by(kept_archive(spark, data_dir).select("usr"), "usr")
    return top_k(counts, k, "count", "usr")


def tweets_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language code: tweets, distinct users and geolocated tweets."""
    return (
        kept_archive(spark, data_dir)
        .groupBy("language")
        .agg(
            F.count(F.lit(1)).alias("tweets"),
            F.countDistinct("usr").alias("users"),
            F.count(F.when(F.col("geolocated"), 1)).alias("geolocated"),
        )
    )


def tweets_per_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per named place: tweets and distinct users; the empty place is left out."""
    return (
        kept_archive(spark, data_dir)
        .where(F.col("place") != F.lit(""))
        .groupBy("place")
        .agg(F.count(F.lit(1)).alias("tweets"), F.countDistinct("usr").alias("users"))
    )


def _timed(spark: SparkSession, data_dir: str) -> DataFrame:
    tweets = A.with_archive_time(kept_archive(spark, data_dir))
    return tweets.where(F.col("ts").isNotNull()).withColumn("day", F.to_date("ts"))


def daily_tweet_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: tweets, distinct users and the geolocated share."""
    return (
        _timed(spark, data_dir)
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("tweets"),
            F.countDistinct("usr").alias("users"),
            F.avg(F.col("geolocated").cast("double")).alias("geolocated_share"),
        )
    )


def user_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timed tweets per user and UTC day."""
    return _timed(spark, data_dir).groupBy("usr", "day").agg(F.count(F.lit(1)).alias("tweets"))


def user_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: first and last tweet time (by the tweet's own time) and timed tweets."""
    return (
        _timed(spark, data_dir)
        .groupBy("usr")
        .agg(
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
            F.count(F.lit(1)).alias("tweets"),
        )
    )


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: stated, finite sentiments, their number, mean, minimum and maximum."""
    return (
        A.rated_sentiment(_timed(spark, data_dir))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("rated"),
            F.avg("sentiment_value").alias("avg_sentiment"),
            F.min("sentiment_value").alias("min_sentiment"),
            F.max("sentiment_value").alias("max_sentiment"),
        )
    )


def sentiment_by_user(spark: SparkSession, data_dir: str, min_rated: int = 20) -> DataFrame:
    """Mean stated sentiment per user with at least ``min_rated`` rated tweets."""
    return (
        A.rated_sentiment(kept_archive(spark, data_dir))
        .groupBy("usr")
        .agg(F.count(F.lit(1)).alias("rated"), F.avg("sentiment_value").alias("avg_sentiment"))
        .where(F.col("rated") >= F.lit(min_rated))
    )


def top_favourited_tweets(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` tweets (by parsed id, copies merged) with the highest favourites count."""
    per_tweet = (
        kept_archive(spark, data_dir)
        .where(F.col("raw_tweetid").isNotNull())
        .groupBy("tweetid")
        .agg(F.max(F.col("favourites").cast("bigint")).alias("favourites"))
    )
    return top_k(per_tweet, k, "favourites", "tweetid")


def geo_grid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geolocated tweets per one-degree cell (floor of longitude and latitude)."""
    lon, lat = F.col("longitude"), F.col("latitude")
    return (
        kept_archive(spark, data_dir)
        .where(F.col("geolocated") & lon.between(-180.0, 180.0) & lat.between(-90.0, 90.0))
        .groupBy(F.floor(lon).cast("int").alias("cell_lon"), F.floor(lat).cast("int").alias("cell_lat"))
        .agg(F.count(F.lit(1)).alias("tweets"), F.countDistinct("usr").alias("users"))
    )


def tweet_rejects_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines per first failing field, with one example line (the smallest)."""
    return (
        A.rejected_lines(parsed_archive(spark, data_dir))
        .groupBy(F.col("reject_reason").alias("reason"))
        .agg(F.count(F.lit(1)).alias("lines"), F.min("value").alias("sample_line"))
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys held by two or more lines: line count, distinct texts and first (file, line)."""
    keyed = A.derive_dedup_key(archive_lines(spark, data_dir)).where(F.col("dedup_key").isNotNull())
    return (
        keyed.groupBy("dedup_key")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct(F.sha2("value", 256)).alias("distinct_values"),
            F.min(F.struct("source_file", "line_no")).alias("first"),
        )
        .where(F.col("lines") >= 2)
        .select(
            "dedup_key", "lines", "distinct_values",
            F.col("first.source_file").alias("first_file"),
            F.col("first.line_no").alias("first_line_no"),
        )
    )


def distinct_tweets_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: raw lines and distinct duplicate keys among them."""
    users = (
        pin(archive_lines(spark, data_dir), A.split_fields(F.col("value")), "parts", "value")
        .where(F.size("parts") > 3)
        .select(A.field(F.col("parts"), 3).alias("usr"), A.dedup_key(F.col("parts")).alias("dedup_key"))
    )
    return users.groupBy("usr").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("dedup_key").alias("tweets")
    )


def approx_favourites_quantiles(
    spark: SparkSession,
    data_dir: str,
    probabilities: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999),
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quantiles of stated favourites counts (rank error about 1/accuracy).

    ``percentile_approx`` merges per-partition Greenwald-Khanna summaries, so its
    memory is bounded by ``accuracy`` whatever the row count; each answer is a value
    that occurs in the data.
    """
    stated = kept_archive(spark, data_dir).where(F.col("raw_favourites").isNotNull())
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    quantiles = stated.agg(
        F.percentile_approx(F.col("favourites").cast("bigint"), probs, accuracy).alias("values")
    )
    return quantiles.select(
        F.explode(F.arrays_zip(probs.alias("q"), F.col("values").alias("value"))).alias("pair")
    ).select(F.col("pair.q").alias("q"), F.col("pair.value").cast("bigint").alias("value"))


def approx_daily_distinct_users(spark: SparkSession, data_dir: str, rsd: float = 0.005) -> DataFrame:
    """Per UTC day: exact tweets and a HyperLogLog++ estimate of distinct users."""
    return (
        _timed(spark, data_dir)
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("tweets"),
            F.approx_count_distinct("usr", rsd).alias("users_estimate"),
        )
    )


def sample_archive_lines(
    spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """A reproducible Bernoulli sample of raw lines.

    A row is kept when a seeded 64-bit hash of its (source_file, line_no), scaled to
    [0, 1), is below ``fraction``.  The decision depends only on the row and the
    seed, never on how the table is split into files or tasks.
    """
    lines = archive_lines(spark, data_dir)
    return lines.where(_uniform(seed, "source_file", "line_no") < F.lit(fraction)).select(
        "source_file", "line_no", "value"
    )


_MANTISSA = (1 << 53) - 1


def _uniform(seed: int, *cols: str):
    bits = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]).bitwiseAND(F.lit(_MANTISSA))
    return bits.cast("double") / F.lit(float(1 << 53))


# ---- cross-check SQL (DuckDB) ---------------------------------------------------
# The same reports in DuckDB SQL over a view ``archive_lines``, used to test the
# Spark plans.  ``PARSED_ARCHIVE_CTE`` restates the converter's rules: split at |
# with trailing empty fields dropped, JVM number grammar, defaults, first failure.

_FLOAT_RE = r"[\x00-\x20]*[+-]?(NaN|Infinity|((([0-9]+\.?[0-9]*)|(\.[0-9]+))([eE][+-]?[0-9]+)?|0[xX](([0-9a-fA-F]+\.?)|([0-9a-fA-F]*\.[0-9a-fA-F]+))[pP][+-]?[0-9]+)[fFdD]?)[\x00-\x20]*"


def _num(field: str, kind: str) -> str:
    clean = f"regexp_replace(regexp_replace({field}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '[fFdD]$', '')"
    hex_re = "([+-]?)0[xX]([0-9a-fA-F]*)\\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)"

    def part(i: int) -> str:
        return f"regexp_extract({clean}, '{hex_re}', {i})"

    hex_value = (
        f"(CASE WHEN {part(1)} = '-' THEN -1 ELSE 1 END) * "
        f"(coalesce(try_cast('0x' || nullif({part(2)}, '') AS HUGEINT), 0) + "
        f"coalesce(try_cast('0x' || nullif({part(3)}, '') AS HUGEINT), 0) / pow(16, length({part(3)}))) * "
        f"pow(2, try_cast({part(4)} AS INTEGER))"
    )
    return (
        f"CASE WHEN regexp_full_match({field}, '{_FLOAT_RE}') THEN "
        f"CASE WHEN regexp_matches({field}, '0[xX]') THEN CAST({hex_value} AS {kind}) "
        f"ELSE try_cast({clean} AS {kind}) END END"
    )


PARSED_ARCHIVE_CTE = f"""
split AS (
  SELECT source_file, line_no, value, string_split(rtrim(value, '|'), '|') AS p FROM archive_lines
),
raw AS (
  SELECT source_file, line_no, value, len(p) AS n_fields,
         nullif(p[1], '') AS f0, nullif(p[2], '') AS f1, nullif(p[3], '') AS f2, nullif(p[4], '') AS f3,
         nullif(p[5], '') AS f4, nullif(p[6], '') AS f5, nullif(p[7], '') AS f6, nullif(p[8], '') AS f7,
         nullif(p[9], '') AS f8, nullif(p[10], '') AS f9, nullif(p[11], '') AS f10, nullif(p[12], '') AS f11
  FROM split
),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(f1, '[+-]?[0-9]+') THEN try_cast(f1 AS BIGINT) END AS t_id,
    {_num('f5', 'DOUBLE')} AS t_lon,
    {_num('f6', 'DOUBLE')} AS t_lat,
    CASE WHEN regexp_full_match(f10, '[+-]?[0-9]+') THEN try_cast(f10 AS INTEGER) END AS t_fav,
    {_num('f11', 'FLOAT')} AS t_sent
  FROM raw
),
parsed AS (
  SELECT source_file, line_no, value,
    coalesce(f0, '') AS key, coalesce(t_id, 0) AS tweetid, coalesce(f2, '') AS content,
    coalesce(f3, '') AS usr, coalesce(f4, '') AS tstamp,
    coalesce(t_lon, 0.0) AS longitude, coalesce(t_lat, 0.0) AS latitude,
    coalesce(lower(f7) = 'true', false) AS geolocated,
    coalesce(f8, '') AS language, coalesce(f9, '') AS place,
    coalesce(t_fav, 0) AS favourites, coalesce(t_sent, 0.0::FLOAT) AS sentiment,
    f1 AS raw_tweetid, f10 AS raw_favourites, f11 AS raw_sentiment,
    CASE WHEN f1 IS NOT NULL AND t_id IS NULL THEN 'tweetid'
         WHEN f5 IS NOT NULL AND t_lon IS NULL THEN 'longitude'
         WHEN f6 IS NOT NULL AND t_lat IS NULL THEN 'latitude'
         WHEN f10 IS NOT NULL AND t_fav IS NULL THEN 'favourites'
         WHEN f11 IS NOT NULL AND t_sent IS NULL THEN 'sentiment' END AS reject_reason
  FROM typed
),
kept AS (SELECT * FROM parsed WHERE reject_reason IS NULL),
timed AS (
  SELECT *, CAST(ts AS DATE) AS day FROM (
    SELECT *, CASE WHEN regexp_full_match(tstamp, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                   THEN try_strptime(tstamp, '%Y-%m-%d %H:%M:%S') END AS ts
    FROM kept) WHERE ts IS NOT NULL
),
rated AS (
  SELECT *, CAST(sentiment AS DOUBLE) AS sentiment_value FROM kept
  WHERE raw_sentiment IS NOT NULL AND NOT isnan(sentiment) AND NOT isinf(sentiment)
)"""


def _with(body: str) -> str:
    return f"WITH {PARSED_ARCHIVE_CTE}\n{body}"


ARCHIVE_TOP_USERS_SQL = _with(
    "SELECT usr, count(*) AS count FROM kept GROUP BY usr ORDER BY count DESC, usr LIMIT 100"
)
TWEETS_PER_LANGUAGE_SQL = _with(
    "SELECT language, count(*) AS tweets, count(DISTINCT usr) AS users, "
    "count(*) FILTER (WHERE geolocated) AS geolocated FROM kept GROUP BY language"
)
TWEETS_PER_PLACE_SQL = _with(
    "SELECT place, count(*) AS tweets, count(DISTINCT usr) AS users FROM kept WHERE place <> '' GROUP BY place"
)
DAILY_TWEET_VOLUME_SQL = _with(
    "SELECT day, count(*) AS tweets, count(DISTINCT usr) AS users, "
    "avg(CASE WHEN geolocated THEN 1.0 ELSE 0.0 END)::DOUBLE AS geolocated_share FROM timed GROUP BY day"
)
USER_DAILY_COUNTS_SQL = _with("SELECT usr, day, count(*) AS tweets FROM timed GROUP BY usr, day")
USER_FIRST_LAST_SEEN_SQL = _with(
    "SELECT usr, min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS tweets FROM timed GROUP BY usr"
)
DAILY_SENTIMENT_SQL = _with(
    "SELECT day, count(*) AS rated, avg(sentiment::DOUBLE) AS avg_sentiment, min(sentiment::DOUBLE) AS min_sentiment, "
    "max(sentiment::DOUBLE) AS max_sentiment FROM timed "
    "WHERE raw_sentiment IS NOT NULL AND NOT isnan(sentiment) AND NOT isinf(sentiment) GROUP BY day"
)
SENTIMENT_BY_USER_SQL = _with(
    "SELECT usr, count(*) AS rated, avg(sentiment_value) AS avg_sentiment FROM rated GROUP BY usr HAVING count(*) >= 20"
)
TOP_FAVOURITED_TWEETS_SQL = _with(
    "SELECT tweetid, max(favourites)::BIGINT AS favourites FROM kept WHERE raw_tweetid IS NOT NULL "
    "GROUP BY tweetid ORDER BY favourites DESC, tweetid LIMIT 100"
)
GEO_GRID_COUNTS_SQL = _with(
    "SELECT floor(longitude)::INTEGER AS cell_lon, floor(latitude)::INTEGER AS cell_lat, count(*) AS tweets, "
    "count(DISTINCT usr) AS users FROM kept WHERE geolocated AND longitude BETWEEN -180 AND 180 "
    "AND latitude BETWEEN -90 AND 90 GROUP BY 1, 2"
)
TWEET_REJECTS_BY_REASON_SQL = _with(
    "SELECT reject_reason AS reason, count(*) AS lines, min(value) AS sample_line FROM parsed "
    "WHERE reject_reason IS NOT NULL GROUP BY reject_reason"
)
TWEETS_PER_USER_JOB_SQL = _with(
    "SELECT f3_all AS usr, count(*) AS count FROM (SELECT coalesce(f3, '') AS f3_all FROM raw WHERE n_fields > 3) "
    "GROUP BY f3_all"
)
ACTIVE_USERS_JOB_SQL = _with(
    "SELECT f3_all AS usr, count(*) AS count FROM (SELECT coalesce(f3, '') AS f3_all FROM raw WHERE n_fields > 3) "
    "GROUP BY f3_all HAVING count(*) >= 2"
)
_KEYED = "SELECT *, coalesce(f1, coalesce(f0, '')) AS dedup_key FROM raw WHERE n_fields >= 2"
REMOVE_DUPLICATES_JOB_SQL = _with(f"SELECT dedup_key, min(value) AS value FROM ({_KEYED}) GROUP BY dedup_key")
DUPLICATE_KEY_REPORT_SQL = _with(
    f"SELECT dedup_key, count(*) AS lines, count(DISTINCT value) AS distinct_values, "
    f"min(struct_pack(f := source_file, l := line_no)).f AS first_file, "
    f"min(struct_pack(f := source_file, l := line_no)).l AS first_line_no "
    f"FROM ({_KEYED}) GROUP BY dedup_key HAVING count(*) >= 2"
)
DISTINCT_TWEETS_PER_USER_SQL = _with(
    f"SELECT coalesce(f3, '') AS usr, count(*) AS lines, count(DISTINCT dedup_key) AS tweets "
    f"FROM ({_KEYED}) WHERE n_fields > 3 GROUP BY coalesce(f3, '')"
)
