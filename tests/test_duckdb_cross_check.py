"""Each report with cross-check SQL must equal DuckDB's answer over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from chirpline.plans import archive_reports as AR
from chirpline.plans import batch_jobs as BJ
from chirpline.plans import message_reports as MR
from chirpline.plans import status_reports as SR

CASES = {
    "archive_top_users": (AR.archive_top_users, AR.ARCHIVE_TOP_USERS_SQL),
    "tweets_per_language": (AR.tweets_per_language, AR.TWEETS_PER_LANGUAGE_SQL),
    "tweets_per_place": (AR.tweets_per_place, AR.TWEETS_PER_PLACE_SQL),
    "daily_tweet_volume": (AR.daily_tweet_volume, AR.DAILY_TWEET_VOLUME_SQL),
    "user_daily_counts": (AR.user_daily_counts, AR.USER_DAILY_COUNTS_SQL),
    "user_first_last_seen": (AR.user_first_last_seen, AR.USER_FIRST_LAST_SEEN_SQL),
    "daily_sentiment": (AR.daily_sentiment, AR.DAILY_SENTIMENT_SQL),
    "sentiment_by_user": (AR.sentiment_by_user, AR.SENTIMENT_BY_USER_SQL),
    "top_favourited_tweets": (AR.top_favourited_tweets, AR.TOP_FAVOURITED_TWEETS_SQL),
    "geo_grid_counts": (AR.geo_grid_counts, AR.GEO_GRID_COUNTS_SQL),
    "tweet_rejects_by_reason": (AR.tweet_rejects_by_reason, AR.TWEET_REJECTS_BY_REASON_SQL),
    "tweets_per_user_job": (BJ.tweets_per_user_job, AR.TWEETS_PER_USER_JOB_SQL),
    "active_users_job": (BJ.active_users_job, AR.ACTIVE_USERS_JOB_SQL),
    "remove_duplicates_job": (BJ.remove_duplicates_job, AR.REMOVE_DUPLICATES_JOB_SQL),
    "duplicate_key_report": (AR.duplicate_key_report, AR.DUPLICATE_KEY_REPORT_SQL),
    "distinct_tweets_per_user": (AR.distinct_tweets_per_user, AR.DISTINCT_TWEETS_PER_USER_SQL),
    "statuses_per_minute_by_lang": (SR.statuses_per_minute_by_lang, SR.STATUSES_PER_MINUTE_BY_LANG_SQL),
    "mention_edges": (SR.mention_edges, SR.MENTION_EDGES_SQL),
    "top_mentioned_users": (SR.top_mentioned_users, SR.TOP_MENTIONED_USERS_SQL),
    "statuses_in_box": (SR.statuses_in_box, SR.STATUSES_IN_BOX_SQL),
    "message_redelivery_report": (MR.message_redelivery_report, MR.MESSAGE_REDELIVERY_REPORT_SQL),
    "late_messages_per_window": (MR.late_messages_per_window, MR.LATE_MESSAGES_PER_WINDOW_SQL),
}

TABLES = ["archive_lines", "status_feed", "message_envelopes"]


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(data_root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    return con


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_sql(spark, duck, data_root, name, sf):
    data_dir = os.path.join(data_root, sf) if sf != "odd" else os.path.join(os.path.dirname(data_root.rstrip("/")), "odd") \
        if not os.path.isdir(os.path.join(data_root, "odd")) else os.path.join(data_root, "odd")
    for table in TABLES:
        duck.execute(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    query, sql = CASES[name]
    expected = _rows(duck.execute(sql).fetchall())
    actual = _rows(query(spark, data_dir).collect())
    assert len(actual) == len(expected)
    assert actual == expected
