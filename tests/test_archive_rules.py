"""Archive line rules: splitting, users, duplicate keys and JVM-compatible parsing."""

from __future__ import annotations

from chirpline.operators import archive as A
from chirpline.plans import batch_jobs as B

T = "2024-01-01 10:00:00"

# Lines made up for the test, with the user, duplicate key and parse outcome each should give.
CASES = [
    (f"r1|1|hi|ann|{T}|-0.5|51.5|true|en|Leeds|3|0.1", "ann", "1", None),
    (f"r2|1|again|ann|{T}", "ann", "1", None),
    (f"r3||no id|bob|{T}", "bob", "r3", None),
    (f"r4|001|padded|bob|{T}", "bob", "001", None),
    ("r5|5|short|", None, "5", None),
    (f"r6|6|no user||{T}", "", "6", None),
    (f"r7|x7|bad id|cy|{T}", "cy", "x7", "tweetid"),
    (f"r8| 8|spaced id|cy|{T}", "cy", " 8", "tweetid"),
    (f"r9|9|a|b|cy|{T}", "b", "9", "longitude"),
    (f"r10|10|hi|di|{T}|||yes", "di", "10", None),
    (f"r11|11|hi|di|{T}||||||2147483648", "di", "11", "favourites"),
    (f"r12|12|hi|di|{T}|inf", "di", "12", "longitude"),
    (f'r13|13|"hi|e,d|{T}|||TRUE|||1|0.5|extra', "e,d", "13", None),
    ("r14||", None, None, None),
    ("", None, None, None),
    (f"r15|15|hex|fy|{T}|0x1p3|1.5f|true|en||+7| NaN ", "fy", "15", None),
]


def _lines(spark):
    return spark.createDataFrame([(i, v) for i, (v, *_rest) in enumerate(CASES)], "line_no long, value string")


def test_users(spark):
    users = [r.usr for r in A.extract_users(_lines(spark)).collect()]
    assert sorted(users) == sorted(u for _, u, _, _ in CASES if u is not None)


def test_dedup_keys(spark):
    rows = A.derive_dedup_key(_lines(spark)).orderBy("line_no").collect()
    assert [r.dedup_key for r in rows] == [k for _, _, k, _ in CASES]


def test_parse_outcomes(spark):
    rows = A.parse_tweets(_lines(spark), keep=["line_no"]).orderBy("line_no").collect()
    assert [r.reject_reason for r in rows] == [reason for *_, reason in CASES]
    by_no = {r.line_no: r for r in rows}
    assert by_no[1].longitude == 0.0 and by_no[1].favourites == 0
    assert by_no[2].tweetid == 0
    assert by_no[3].tweetid == 1
    assert by_no[9].geolocated is False
    assert by_no[12].geolocated is True and by_no[12].usr == "e,d"
    assert by_no[14].usr == "" and by_no[14].tweetid == 0
    assert by_no[15].longitude == 8.0 and by_no[15].favourites == 7


def test_kept_plus_rejected_is_input(spark):
    kept, rejects = B.convert_to_json(_lines(spark))
    assert kept.count() + rejects.count() == len(CASES)


def test_dedup_is_idempotent(spark):
    kept, _ = B.remove_duplicates(_lines(spark))
    again, _ = B.remove_duplicates(kept.select("value"))
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, again.collect()))
    assert kept.where("dedup_key = '1'").first().value.startswith("r1|")


def test_json_keeps_shortest_float_text(spark):
    kept, _ = B.convert_to_json(_lines(spark).where("line_no = 0"))
    text = B.tweet_json_text(kept).first().value
    assert '"sentiment":0.1}' in text and '"location":{"longitude":-0.5,' in text
