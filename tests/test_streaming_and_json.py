"""Lateness and redelivery in the streaming job, strict JSON text, and long graphs, on rows built here."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from chirpline.functions import strict_json as J
from chirpline.operators.graph import connected_components
from chirpline.plans import message_reports
from chirpline.schemas import ENVELOPE
from chirpline.streaming.popular_hashtags import read_envelope_stream, start_popular_hashtags

START = datetime(2026, 3, 14, 18, 0, 30)


def envelope(number: int, published: float, received: float, tag: str) -> dict:
    """A made-up message; times are seconds after START."""
    payload = f'{{"usr": "u{number}", "hashtags": [{{"text": "{tag}"}}]}}'.encode()
    return {"message_id": number, "publish_time": START + timedelta(seconds=published),
            "received_at": START + timedelta(seconds=received), "payload": bytearray(payload)}


@pytest.mark.parametrize("length,slide", [(5, 1), (1, 1), (1, 2)])
def test_stream_finds_what_the_batch_report_finds(spark, tmp_path, length, slide):
    folder = str(tmp_path / "message_envelopes.parquet")
    broken = envelope(6, 20, 21, "mended") | {"payload": bytearray(b"{bad")}
    files = [
        [envelope(1, 0, 1, "early"), broken],
        # The late copy of a message comes before its first delivery, and one message arrives 190 s late.
        [envelope(2, 5, 1900, "again"), envelope(2, 5, 6, "again"), envelope(3, 2, 192, "slow"), envelope(4, 185, 186, "next")],
        # What was broken at first stays out.
        [envelope(6, 20, 22, "mended"), envelope(5, 100_000, 100_001, "end")],
        # A day late, and broken.
        [broken | {"message_id": 7}, envelope(8, 200_000, 200_001, "end")],
    ]
    for rows in files:
        spark.createDataFrame([tuple(r[n] for n in ENVELOPE.fieldNames()) for r in rows], ENVELOPE).coalesce(1).write.mode("append").parquet(folder)
    table = f"tags_{length}_{slide}_{tmp_path.name[-1]}"
    stream = read_envelope_stream(spark, folder, max_files_per_trigger=1)
    start_popular_hashtags(spark, stream, str(tmp_path / "checkpoint"), table, length_min=length, slide_min=slide,
                           table_location=str(tmp_path / "table"), available_now=True).awaitTermination()
    found = {tuple(r) for r in spark.table(table).where("hashtag <> 'end'").collect()}
    batch = message_reports.popular_hashtags(spark, str(tmp_path), length_min=length, slide_min=slide)
    assert found == {tuple(r) for r in batch.where("hashtag <> 'end'").collect()}
    if length == 5:
        assert Counter(hashtag for hashtag, _, _ in found) == {"early": 5, "again": 5, "slow": 2, "next": 5}
    assert {(r["message_id"], r["reason"]) for r in spark.table(f"{table}_quarantine").collect()} == {(6, "malformed"), (7, "malformed")}
    assert spark.table(f"{table}_messages").select("message_id").distinct().count() == 8


def test_one_file_is_decoded_by_as_many_tasks_as_hold_the_state(spark, tmp_path):
    rows = [envelope(n, n, n + 1, "tag") for n in range(50)]
    folder, table = str(tmp_path / "landing"), f"dealt_{tmp_path.name[-1]}"
    spark.createDataFrame([tuple(r[n] for n in ENVELOPE.fieldNames()) for r in rows], ENVELOPE).coalesce(1).write.parquet(folder)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    start_popular_hashtags(spark, read_envelope_stream(spark, folder), str(tmp_path / "checkpoint"), table,
                           table_location=str(tmp_path / "table"), available_now=True, state_partitions=7).awaitTermination()
    spark.conf.set("spark.sql.shuffle.partitions", before)
    files = spark.table(f"{table}_messages").groupBy("_metadata.file_path").count().collect()
    assert len(files) == 7 and sum(r["count"] for r in files) == 50


@pytest.mark.parametrize("text,single", [
    ('{"usr": "a"}', True), ('{"usr": "a"}\t\n', True), ('{"usr": "a"}] junk', False), ('{"usr": "a"}, {}', False), ('{"usr": "a"', False), ("null", False), ('{"usr": "a"} {"usr": "b"}', False), ('{"usr": "a"}}', False), ('[1]', False), ("", False),
])
def test_one_json_object(spark, text, single):
    row = spark.createDataFrame([(text,)], "v string").select(J.is_object(J.parse(F.col("v"))).alias("x")).first()
    assert bool(row["x"]) is single


def test_numbers_become_strings_as_written(spark):
    text = r'{"a": 1.50, "b 2": [-0, 1e3, "x 12 \" 5"], "c": {"d": 1e400}, "e": true} '
    quoted = r'{"a": "1.50", "b 2": ["-0", "1e3", "x 12 \" 5"], "c": {"d": "1e400"}, "e": true} '
    long = '{"t": "' + "9 " * 50_000 + '"}'
    found = spark.createDataFrame([(text,), (long,)], "v string").select(J.quote_numbers(F.col("v"))).collect()
    assert [r[0] for r in found] == [quoted, long]


def test_a_long_path_is_one_component(spark):
    links = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(spark.range(62).toDF("node"), links).collect()
    assert {r["node"]: r["label"] for r in found} == {0: 0, 61: 61} | dict.fromkeys(range(1, 61), 1)
