"""Reports over raw statuses landed from the live feed (``status_feed``).

Redelivered statuses are identical rows, so reports that count statuses first keep
one row per ``status_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from chirpline.operators import graph as G
from chirpline.operators import statuses as S
from chirpline.operators.areas import statuses_in_areas
from chirpline.operators.counting import top_k
from chirpline.operators.windows import top_n_per_window
from chirpline.sources.tables import areas, distinct_statuses, status_feed
from chirpline.session import use_utc


def _statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return distinct_statuses(status_feed(spark, data_dir))


def statuses_in_box(spark: SparkSession, data_dir: str, box=S.EUROPE) -> DataFrame:
    """Every landed row (repeats kept) located in ``box``, and how it matched."""
    use_utc(spark)
    return S.filter_bounding_box(status_feed(spark, data_dir), box).select("status_id", "created_at", "matched_by")


def statuses_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per named area (empty ones included): statuses, by point, by place, distinct users."""
    named = areas(spark, data_dir)
    located = statuses_in_areas(_statuses(spark, data_dir), named)
    counts = located.groupBy("area_id").agg(
        F.count(F.lit(1)).alias("statuses"),
        F.count(F.when(F.col("matched_by") == "point", 1)).alias("by_point"),
        F.count(F.when(F.col("matched_by") == "place", 1)).alias("by_place"),
        F.countDistinct("user.screen_name").alias("users"),
    )
    return named.select("area_id", "name").join(counts, "area_id", "left").select(
        "area_id", "name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("statuses", "by_point", "by_place", "users")],
    )


def hashtags_per_area(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Top ``n`` hashtags among the statuses located in each named area."""
    located = statuses_in_areas(_statuses(spark, data_dir), areas(spark, data_dir))
    counts = S.hashtag_texts(located, "area_id").groupBy("area_id", "hashtag").agg(F.count(F.lit(1)).alias("count"))
    ranked = top_n_per_window(counts.withColumnRenamed("area_id", "window_start"), n)
    return ranked.select(F.col("window_start").alias("area_id"), "hashtag", "count")


def hashtags_per_country(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Top ``n`` hashtags per place country code."""
    placed = _statuses(spark, data_dir).where(F.col("place.country_code").isNotNull()).withColumn(
        "country_code", F.col("place.country_code")
    )
    counts = S.hashtag_texts(placed, "country_code").groupBy("country_code", "hashtag").agg(
        F.count(F.lit(1)).alias("count")
    )
    ranked = top_n_per_window(counts.withColumnRenamed("country_code", "window_start"), n)
    return ranked.select(F.col("window_start").alias("country_code"), "hashtag", "count")


def _mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _statuses(spark, data_dir)
        .select("status_id", F.col("user.screen_name").alias("source"), F.explode("entities.user_mentions").alias("m"))
        .select("status_id", "source", F.col("m.screen_name").alias("target"))
        .where(F.col("target").isNotNull())
    )


def top_mentioned_users(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most mentioned screen names, with mentions and distinct mentioning statuses."""
    counts = _mentions(spark, data_dir).groupBy(F.col("target").alias("screen_name")).agg(
        F.count(F.lit(1)).alias("mentions"), F.countDistinct("status_id").alias("statuses")
    )
    return top_k(counts, k, "mentions", "screen_name")


def mention_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted who-mentions-whom edges (self-mentions kept)."""
    return (
        _mentions(spark, data_dir)
        .where(F.col("source").isNotNull())
        .groupBy("source", "target")
        .agg(F.count(F.lit(1)).alias("mentions"), F.countDistinct("status_id").alias("statuses"))
    )


def mention_pagerank(spark: SparkSession, data_dir: str, damping: float = 0.85) -> DataFrame:
    """PageRank of screen names over the mention graph, weighted by mentions."""
    edges = mention_edges(spark, data_dir).where(F.col("source") != F.col("target")).select(
        F.col("source").alias("src"), F.col("target").alias("dst"), F.col("mentions").cast("double").alias("weight")
    )
    return G.pagerank(edges, damping).select(F.col("node").alias("screen_name"), "rank")


def _components(nodes: DataFrame, links: DataFrame, name: str) -> DataFrame:
    labels = G.with_component_size(G.connected_components(nodes, links))
    return labels.select(F.col("node").alias(name), F.col("label").alias("component"), "size")


def mention_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected communities of the mention graph, direction ignored."""
    edges = mention_edges(spark, data_dir)
    nodes = edges.select(F.col("source").alias("node")).union(edges.select(F.col("target").alias("node")))
    links = edges.select(F.col("source").alias("a"), F.col("target").alias("b"))
    return _components(nodes, links, "screen_name")


def hashtag_pairs(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` hashtag pairs held by the most statuses."""
    pairs = S.tag_pairs(S.distinct_tag_sets(_statuses(spark, data_dir)))
    counts = pairs.groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("statuses"))
    return counts.orderBy(F.col("statuses").desc(), "tag_a", "tag_b").limit(k)


def hashtag_cooccurrence_components(spark: SparkSession, data_dir: str, min_statuses: int = 2) -> DataFrame:
    """Hashtag clusters linked by co-occurring in at least ``min_statuses`` statuses."""
    sets = S.distinct_tag_sets(_statuses(spark, data_dir))
    nodes = sets.select(F.explode("tags").alias("node"))
    links = (
        S.tag_pairs(sets).groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_statuses)
        .select(F.col("tag_a").alias("a"), F.col("tag_b").alias("b"))
    )
    return _components(nodes, links, "hashtag")


def statuses_per_minute_by_lang(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct statuses and users per creation minute and language (null its own value)."""
    return (
        _statuses(spark, data_dir)
        .groupBy(F.date_trunc("minute", "created_at").alias("minute"), "lang")
        .agg(F.count(F.lit(1)).alias("statuses"), F.countDistinct("user.screen_name").alias("users"))
    )


def ingested_messages(spark: SparkSession, data_dir: str, box=S.WORLD) -> DataFrame:
    """The messages the ingest job publishes: located rows (repeats kept), reshaped."""
    use_utc(spark)
    return S.normalize_statuses(S.filter_bounding_box(status_feed(spark, data_dir), box))


# ---- cross-check SQL (DuckDB) over a view ``status_feed`` -----------------------

_DISTINCT_STATUSES = "(SELECT DISTINCT ON (status_id) * FROM status_feed)"

STATUSES_PER_MINUTE_BY_LANG_SQL = (
    "SELECT date_trunc('minute', created_at) AS minute, lang, count(*) AS statuses, "
    f"count(DISTINCT \"user\".screen_name) AS users FROM {_DISTINCT_STATUSES} GROUP BY 1, 2"
)
MENTION_EDGES_SQL = (
    "SELECT source, target, count(*) AS mentions, count(DISTINCT status_id) AS statuses FROM ("
    "SELECT status_id, \"user\".screen_name AS source, unnest(entities.user_mentions).screen_name AS target "
    f"FROM {_DISTINCT_STATUSES}) WHERE source IS NOT NULL AND target IS NOT NULL GROUP BY source, target"
)
TOP_MENTIONED_USERS_SQL = (
    "SELECT target AS screen_name, count(*) AS mentions, count(DISTINCT status_id) AS statuses FROM ("
    "SELECT status_id, unnest(entities.user_mentions).screen_name AS target "
    f"FROM {_DISTINCT_STATUSES}) WHERE target IS NOT NULL GROUP BY target ORDER BY mentions DESC, screen_name LIMIT 100"
)
STATUSES_IN_BOX_SQL = (
    "SELECT status_id, created_at, matched_by FROM (SELECT status_id, created_at, CASE "
    "WHEN coalesce(coordinates.type = 'Point', false) THEN CASE WHEN coordinates.coordinates[1] BETWEEN -10 AND 60 "
    "AND coordinates.coordinates[2] BETWEEN 36 AND 72 THEN 'point' END "
    "WHEN place.bounding_box IS NOT NULL AND list_min([c[1] FOR c IN place.bounding_box.coordinates[1]]) <= 60 "
    "AND list_max([c[1] FOR c IN place.bounding_box.coordinates[1]]) >= -10 "
    "AND list_min([c[2] FOR c IN place.bounding_box.coordinates[1]]) <= 72 "
    "AND list_max([c[2] FOR c IN place.bounding_box.coordinates[1]]) >= 36 THEN 'place' END AS matched_by "
    "FROM status_feed) WHERE matched_by IS NOT NULL"
)
