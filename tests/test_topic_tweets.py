"""The message topic in the tweet table: every message once, whatever is delivered or run again."""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta

import pytest

from chirpline.plans import tables
from chirpline.schemas import ENVELOPE, TWEET_TABLE
from chirpline.streaming import topic_tweets as job
from chirpline.streaming.popular_hashtags import read_envelope_stream

START = datetime(2026, 3, 14, 18, 30)
# Payloads made up for the test.
FULL = (b'{"usr": "ann", "tstamp": "2026-03-14 18:29:58", "tweet": "hi #a", "hashtags": [{"text": "a"}], "lang": "en",'
        b' "location": {"geolocated": true, "coordinates": {"lon": 1.5, "lat": 2}}, "place": {"name": "Cork"}}')
SPARE = b'{"usr": "tmj_b", "tstamp": "soon", "hashtags": []}'


def delivered(number: int, payload: bytes, after: timedelta = timedelta(0)) -> tuple:
    published = START + timedelta(hours=number)
    return number, bytearray(payload), published, published + after


@pytest.fixture
def topic(spark, tmp_path):
    folder, database = str(tmp_path / "topic"), f"live_{uuid.uuid4().hex[:8]}"

    def run(rows: list[tuple], checkpoint: str = "first"):
        if rows:
            spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.mode("append").parquet(folder)
        job.start_topic_to_tweets(spark, read_envelope_stream(spark, folder), str(tmp_path / checkpoint), database, every=None).awaitTermination()
        return (sorted(r["key"] for r in spark.table(f"{database}.{tables.LOADED_TABLE}").collect()),
                sorted((r["message_id"], r["reason"]) for r in spark.table(f"{database}.{job.MESSAGE_QUARANTINE}").collect()))

    run.database = database
    return run


def test_columns_follow_the_tweet_table(spark, topic):
    topic([delivered(1, FULL), delivered(2, SPARE)])
    table = spark.table(f"{topic.database}.{tables.LOADED_TABLE}")
    assert [(f.name, f.dataType) for f in table.schema] == [(f.name, f.dataType) for f in TWEET_TABLE]
    full, spare = (tuple(r) for r in table.orderBy("key").collect())
    assert full == ("1", None, "hi #a", "ann", datetime(2026, 3, 14, 18, 29, 58), (1.5, 2.0, True), "en", "Cork", None, None)
    assert spare == ("2", None, None, "tmj_b", None, (None, None, None), None, None, None, None)


def test_redeliveries_and_restarts_add_nothing(topic):
    late = timedelta(days=40)
    assert topic([delivered(1, FULL), delivered(2, b"{bad"), delivered(1, FULL, late)]) == (["1"], [(2, "malformed")])
    # The first delivery decides, also if a later one could be decoded.
    assert topic([delivered(1, FULL, late), delivered(2, FULL, late), delivered(3, SPARE)]) == (["1", "3"], [(2, "malformed")])
    assert topic([]) == (["1", "3"], [(2, "malformed")])
    assert topic([], checkpoint="second") == (["1", "3"], [(2, "malformed")])


def test_a_batch_that_runs_again_adds_nothing(spark, topic, monkeypatch):
    # The first attempt stops after its tables are written, before the load is finished.
    append = tables.append_by_name

    def stop_at_the_end(rows, name):
        if name.endswith(tables.LOADS_TABLE):
            raise RuntimeError("stopped")
        append(rows, name)

    monkeypatch.setattr(tables, "append_by_name", stop_at_the_end)
    with pytest.raises(Exception, match="stopped"):
        topic([delivered(1, FULL), delivered(2, b"")])
    assert spark.table(f"{topic.database}.{tables.LOADED_TABLE}").count() == 0
    monkeypatch.undo()
    assert topic([]) == (["1"], [(2, "malformed")])
