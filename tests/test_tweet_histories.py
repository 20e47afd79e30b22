"""Sessions, hashtag sentiment and merged copies, on archive lines made up for the tests."""

from __future__ import annotations

from chirpline.plans import tweet_histories as H


def archive(spark, folder, lines: list[str]) -> str:
    rows = [("f", i, line) for i, line in enumerate(lines, 1)]
    spark.createDataFrame(rows, "source_file string, line_no bigint, value string").write.parquet(str(folder / "archive_lines.parquet"))
    return str(folder)


def test_sessions_cross_midnight_and_end_at_the_gap(spark, tmp_path):
    times = ["2026-03-14 23:50:00", "2026-03-15 00:19:59", "2026-03-15 00:49:59", "2026-03-14 23:50:00", "2026-03-15", "2026-02-30 10:00:00"]
    folder = archive(spark, tmp_path, [f"k{i}|{i}|text|ann|{t}" for i, t in enumerate(times)] + ["k|9|text||2026-03-15 00:00:00"])
    found = {(r["usr"], str(r["session_start"]), str(r["session_end"]), r["tweets"])
             for r in H.user_posting_sessions(spark, folder).selectExpr("usr", "string(session_start)", "string(session_end)", "tweets").collect()}
    assert found == {
        ("ann", "2026-03-14 23:50:00", "2026-03-15 00:19:59", 3), ("ann", "2026-03-15 00:49:59", "2026-03-15 00:49:59", 1),
        ("", "2026-03-15 00:00:00", "2026-03-15 00:00:00", 1),
    }


def test_hashtags_as_written(spark, tmp_path):
    line = "k|1|{}|ann|||||||0|{}"
    folder = archive(spark, tmp_path, [
        line.format("#a #a\t#B_1! x#no (#no ##no", "0.5"), line.format("#a", ""), line.format("#a #é", "-1"), line.format("#é", "NaN"), line.format("# ", "1"),
    ])
    found = {r["hashtag"]: tuple(r)[1:] for r in H.hashtag_sentiment(spark, folder).collect()}
    assert found == {"a": (3, 2, -0.25), "B_1": (1, 1, 0.5), "é": (2, 1, -1.0)}


def test_copies_are_merged_through_chains(spark, tmp_path):
    folder = archive(spark, tmp_path, [
        "k1|7|first|ann||||||||", "k2|7|second|ann|||||||9|", "k2|0|third|ann|||||||2|", "k3|5|x|bob", "k3|4|y|bob", "|0|nobody|bob", "|3|z|cid", "k4||w|dan", "k4||w|dan",
    ])
    found = {r["content"]: (r["key"], r["tweetid"], r["favourites"], r["copies"]) for r in H.merge_tweet_copies_job(spark, folder).collect()}
    assert found == {"third": ("k2", 7, 9, 3), "y": ("k3", 4, 0, 2), "z": ("", 3, 0, 1), "w": ("k4", 0, 0, 2)}
