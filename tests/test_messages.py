"""Strict message decoding and hashtag occurrences."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from chirpline.operators import messages as M, windows as W
from chirpline.plans.learning import spam_scores
from chirpline.streaming import popular_hashtags as P

T = dt.datetime(2024, 1, 1, 0, 0, 10)

# Payloads made up for the test, with the decode outcome and hashtags each should give.
PAYLOADS = [
    (b'{"usr":"ann","hashtags":[{"text":"a"},{"text":"a"},{"text":"A"}]}', None, ["a", "a", "A"]),
    (b'{"usr":"tmj_x","hashtags":[{"text":"a"}]}', None, []),
    (b'{"usr":"tmjx","hashtags":[{"text":"a"}]}', None, ["a"]),
    (b'{"usr":"TMJ_x","hashtags":[{"text":"a"}]}', None, ["a"]),
    (b'{"usr":"ann","hashtags":[]}', None, []),
    (b'{"usr":5,"hashtags":[{"text":7}]}', None, ["7"]),
    (b'{"usr":"ann","hashtags":[{"text":"a","indices":[1]}]}', "unknown_key", []),
    (b'{"usr":"ann","hashtags":[],"location":"x"}', "wrong_shape", []),
    (b"{bad", "malformed", []),
    (b"", "malformed", []),
    (b'{"usr":"ann"}', "missing_field", []),
    (b'{"hashtags":[]}', "missing_field", []),
    (b"null", "malformed", []),
    (b'{"usr":"ann","hashtags":[]}] junk', "malformed", []),
    (b'{"usr":1.50,"hashtags":[{"text":1e3},{"text":"1.0"},{"text":-0}],"location":{"coordinates":{"lon":1.50,"lat":2}}}', None, ["1e3", "1.0", "-0"]),
    (b'{"usr":"ann","hashtags":[{"text":null}]}', "missing_field", []),
    (b'{"usr":"caf\xff","hashtags":[{"text":"b"}]}', None, ["b"]),
]


def _envelopes(spark):
    rows = [(i, bytearray(p), T, T) for i, (p, _, _) in enumerate(PAYLOADS)]
    return spark.createDataFrame(rows, "message_id long, payload binary, publish_time timestamp, received_at timestamp")


def test_decode_reasons(spark):
    decoded = M.decode(_envelopes(spark)).orderBy("message_id").collect()
    assert [r.reason for r in decoded] == [reason for _, reason, _ in PAYLOADS]
    assert decoded[-1].usr == "caf�"


def test_hashtags_after_spam_filter(spark):
    good = M.filter_spam_users(M.decoded(M.decode(_envelopes(spark))))
    tags = M.explode_hashtags(good, "message_id").collect()
    got = sorted((r.message_id, r.hashtag) for r in tags)
    want = sorted((i, t) for i, (_, reason, ts) in enumerate(PAYLOADS) if reason is None for t in ts)
    assert got == want


def test_first_delivery_wins(spark):
    later = T + dt.timedelta(minutes=5)
    rows = [(1, bytearray(b'{"usr":"a","hashtags":[]}'), T, later), (1, bytearray(b'{"usr":"b","hashtags":[]}'), T, T)]
    env = spark.createDataFrame(rows, "message_id long, payload binary, publish_time timestamp, received_at timestamp")
    first = M.decode(M.first_deliveries(env)).collect()
    assert len(first) == 1 and first[0].usr == "b"


MINUTE = dt.timedelta(minutes=1)
COUNTS = [(T, "a\nb,1,x", 5), (T, "é", 7), (T, "z", 7), (T, "cut", 1), (T + MINUTE, "q", 2)]


def _counts(spark):
    rows = [(start, start + MINUTE, tag, count) for start, tag, count in COUNTS]
    return spark.createDataFrame(rows, "window_start timestamp, window_end timestamp, hashtag string, count long")


def test_top_n_cuts_by_count_then_tag_and_stamps_the_last_millisecond(spark):
    found = W.stamp_hashtag_counts(W.top_n_per_window(_counts(spark), 1)).collect()
    last = dt.timedelta(minutes=1, milliseconds=-1)
    assert {tuple(r) for r in found} == {("z", 7, T + last), ("q", 2, T + MINUTE + last)}


def test_a_window_has_one_sorted_file_also_if_written_again(spark, tmp_path):
    folder = str(tmp_path / "windows")
    for _ in range(2):
        P.files_writer(folder, 3)(_counts(spark), 0)
    assert len(list((tmp_path / "windows").glob("*/*.txt"))) == 2
    first, second = "window=part-20240101T000010Z-20240101T000110Z", "window=part-20240101T000110Z-20240101T000210Z"
    time = "2024-01-01T00:01:09Z"
    assert [tuple(r) for r in P.read_window_files(spark, folder).orderBy("folder", "line_no").collect()] == [
        (first, 1, f"z,7,{time}", 7), (first, 2, f"é,7,{time}", 7), (first, 3, f"a\nb,1,x,5,{time}", 5), (second, 1, "q,2,2024-01-01T00:02:09Z", 2),
    ]


def test_the_table_writer_requires_values_and_replaces_windows(spark, tmp_path):
    table = f"tags_{tmp_path.name.replace('-', '_')}"
    P.create_result_table(spark, table, str(tmp_path / "table"))
    for _ in range(2):
        P.table_writer(table, 2)(_counts(spark), 0)
    assert sorted(r["hashtag"] for r in spark.table(table).collect()) == ["q", "z", "é"]


def test_spam_scores_know_bots_by_what_they_post(spark):
    """Made-up accounts; one bot posts without the prefix."""
    rows = [(f"tmj_{i}", "join our team today", ["hiring"]) for i in range(20)] + [(f"u{i}", f"what a match {i}", ["Goal"]) for i in range(60)]
    rows += [("sly", "join our team today", ["hiring"])] * 30
    messages = spark.createDataFrame(rows, "usr string, tweet string, hashtags array<string>").select(
        "*", F.array().cast("array<string>").alias("mentions"), F.lit(None).cast("string").alias("place_name"),
        F.lit(None).cast("boolean").alias("geolocated"), F.lit("en").alias("lang"),
    )
    found = {r["usr"]: (r["messages"], r["spam_score"]) for r in spam_scores(messages).collect()}
    assert len(found) == 81 and found["sly"][0] == 30
    others = max(score for usr, (_, score) in found.items() if usr.startswith("u"))
    assert min(score for usr, (_, score) in found.items() if not usr.startswith("u")) > others


def test_the_rows_of_a_single_file_are_decoded_by_several_tasks(spark, tmp_path):
    rows = spark.range(40).select(
        F.col("id").alias("message_id"), F.lit(b'{"usr":"ann","hashtags":[]}').alias("payload"), F.lit(T).alias("publish_time"), F.lit(T).alias("received_at")
    )
    rows.coalesce(1).write.parquet(str(tmp_path / "topic"))
    stream = P.read_envelope_stream(spark, str(tmp_path / "topic"))
    P.start_decoding(spark, stream, str(tmp_path / "checkpoint"), "dealt", str(tmp_path / "messages"), available_now=True).awaitTermination()
    decoded = spark.read.parquet(str(tmp_path / "messages"))
    assert decoded.where("reason IS NULL").count() == 40
    assert decoded.select("_metadata.file_path").distinct().count() > 1
