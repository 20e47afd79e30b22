"""Loads into the tweet tables, on lines made up for the tests."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from chirpline.plans import batch_jobs, tables
from chirpline.schemas import EXCERPT
from chirpline.sources.text import read_numbered_lines

VALID = [
    '{"usr": "ann", "tstamp": "2026-03-14T10:00:00Z", "content": "one", "favourites": 3, "sentiment": 0.1}',
    '{"usr": "ann", "tstamp": "2026-03-14 10:00:00", "location": {"longitude": 1, "latitude": 2.5, "geolocated": true}}',
    '{"usr": null}', '{}\t', '{"usr": "ann"}', '{"usr": "ann"}',
]
INVALID = [
    '{"usr": "a"}] junk', '{"usr": "a"}, {}', '{"usr": "a", "usr": "b"}', "", "{", '{"usr": "a"} {"usr": "b"}', '{"usr": "a"}}', '{"user": "a"}', '{"location": {"lon": 1}}', '{"usr": 5}',
    '{"favourites": "3"}', '{"favourites": 9223372036854775808}', '{"tstamp": ""}', '{"tstamp": "2026-02-30"}', "[{}]", '{"location": 1}',
]


@pytest.fixture
def database(spark):
    name = f"loads_{uuid.uuid4().hex[:8]}"
    tables.ensure_database(spark, name)
    return name


def lines_of(spark, files: dict[str, list[str]]):
    rows = [(name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, value string")


def test_one_bad_line_leaves_the_table_unchanged(spark, database):
    tables.load_tweets(spark, lines_of(spark, {"a": VALID}), database)
    with pytest.raises(Exception, match="invalid line"):
        tables.load_tweets(spark, lines_of(spark, {"b": VALID + ['{"usr": 5}']}), database)
    found = spark.table(f"{database}.{tables.LOADED_TABLE}")
    assert found.count() == len(VALID)
    assert found.where("usr = 'ann'").count() == 4


def test_loaded_and_quarantined_lines_are_the_input(spark, database):
    tables.load_with_quarantine(spark, lines_of(spark, {"a": VALID + INVALID}), database)
    assert spark.table(f"{database}.{tables.LOADED_TABLE}").count() == len(VALID)
    bad = spark.table(f"{database}.{tables.QUARANTINE_TABLE}").orderBy("line_no").collect()
    assert [(r["source_file"], r["line_no"], r["value"]) for r in bad] == [("a", i, v) for i, v in enumerate(INVALID, len(VALID) + 1)]
    assert all(r["reason"] for r in bad)


def test_a_load_that_fails_midway_shows_nowhere(spark, database):
    good = spark.range(3).select(F.col("id").alias("n"))
    tables.append_load(spark, database, {"one": good, "two": good})
    with pytest.raises(Exception, match="stop"):
        tables.append_load(spark, database, {"one": good, "two": good.select(F.raise_error(F.lit("stop")).cast("bigint").alias("n"))})
    assert spark.table(f"{database}.one_by_load").count() == 6
    assert spark.table(f"{database}.one").count() == spark.table(f"{database}.two").count() == 3


def test_files_are_loaded_once(spark, database):
    first, second = {"a": VALID + INVALID[:2]}, {"b": VALID[:1], "c": INVALID[:3]}
    tables.load_new_files(spark, lines_of(spark, first), database)
    ledger = tables.load_new_files(spark, lines_of(spark, first | second), database)
    assert {tuple(r) for r in ledger.collect()} == {("a", len(VALID), 2), ("b", 1, 0), ("c", 0, 3)}
    assert spark.table(f"{database}.{tables.LOADED_TABLE}").count() == len(VALID) + 1


def test_reports_load_a_folder_once_and_again_when_it_changes(spark, database, tmp_path):
    path = str(tmp_path / "tweet_json_lines.parquet")
    lines_of(spark, {"a": VALID + INVALID}).write.parquet(path)
    for _ in range(2):
        assert tables.loaded_rows(spark, str(tmp_path), database).count() == len(VALID)
    assert spark.table(f"{database}.{tables.LOADS_TABLE}").count() == 1
    lines_of(spark, {"b": VALID}).write.mode("append").parquet(path)
    assert tables.loaded_rows(spark, str(tmp_path), database).count() == 2 * len(VALID)


def test_external_table_holds_what_a_load_accepts(spark, database, tmp_path):
    (tmp_path / "a.json").write_text("\n".join(VALID + INVALID) + "\n")
    name = f"{database}.tweets_external"
    tables.create_external_table(spark, name, str(tmp_path / "*.json"))
    tables.load_tweets(spark, lines_of(spark, {"a": VALID}), database)
    key = lambda r: str(r)
    assert sorted(spark.table(name).collect(), key=key) == sorted(spark.table(f"{database}.{tables.LOADED_TABLE}").collect(), key=key)
    (tmp_path / "b.json").write_text(VALID[0] + "\n")
    assert spark.table(name).count() == len(VALID) + 1
    spark.sql(f"DROP VIEW {name}")
    assert (tmp_path / "a.json").exists()


def test_inserts_match_names_and_are_whole(spark, database):
    name = f"{database}.results"
    tables.create_table(spark, name, EXCERPT)
    rows = lines_of(spark, {"a": ['{"content": "c", "usr": "u"}', '{"tstamp": "2026-03-14"}']})
    assert tables.insert_rows(spark, rows, name).count() == 2
    with pytest.raises(Exception, match="invalid line"):
        tables.insert_rows(spark, lines_of(spark, {"a": ['{"usr": "u"}', '{"usr": "u", "lang": "en"}']}), name)
    assert {(r["usr"], r["content"]) for r in spark.table(name).collect()} == {("u", "c"), (None, None)}


def test_archive_lines_are_loaded_quarantined_or_rejected(spark, database):
    lines = [
        "k1|1|text|ann|2026-03-14 10:00:00|1.5|2|true|en|Leeds|3|0.1",
        "k2|2|text|ann|no time|1.5|2|true|en|Leeds|3|0.1",
        "k3|3|text|ann|2026-03-14 10:00:00|NaN|2|true|en|Leeds|3|0.1",
        "k4|four|text|ann|2026-03-14 10:00:00",
    ]
    batch_jobs.archive_to_table(spark, lines_of(spark, {"a": lines}), database)
    loaded = spark.table(f"{database}.{tables.LOADED_TABLE}").collect()
    assert [(r["key"], r["sentiment"]) for r in loaded] == [("k1", 0.1)]
    quarantined = spark.table(f"{database}.archive_quarantine").collect()
    assert {tuple(r) for r in quarantined} == {("a", 2, "tstamp"), ("a", 3, "longitude")}
    assert [tuple(r) for r in spark.table(f"{database}.archive_rejects").collect()] == [("a", 4, lines[3], "tweetid")]


def test_line_numbers_of_files_read_in_blocks(spark, tmp_path):
    for name, n in (("a", 500), ("b", 3), ("c", 900)):
        (tmp_path / f"{name}.txt").write_text("".join(f"{name}{i}\n" for i in range(1, n + 1)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        rows = read_numbered_lines(spark, str(tmp_path / "*.txt")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == 1403
    assert all(r["value"][1:] == str(r["line_no"]) for r in rows)


def test_batch_jobs_from_file_to_file(spark, tmp_path):
    (tmp_path / "in.psv").write_text("k1|1|a|ann\nk2|1|a|ann\nk3||b|bob\nk4|x|b|bob\nk5\n")
    source, out = str(tmp_path / "in.psv"), lambda name: str(tmp_path / name)
    batch_jobs.main(["tweets-per-user", source, out("users")])
    batch_jobs.main(["active-users", source, out("active"), "--min-tweets", "3"])
    batch_jobs.main(["remove-duplicates", source, out("once")])
    batch_jobs.main(["convert-to-json", source, out("json")])
    read = lambda name: sorted(r["value"] for r in spark.read.text(out(name)).collect())
    assert read("users") == ["ann,2", "bob,2"]
    assert read("active") == []
    assert read("once") == ["k1|1|a|ann", "k3||b|bob", "k4|x|b|bob"]
    assert read("once_rejects") == ["k5"]
    assert len(read("json")) == 4
    assert spark.read.json(out("json_rejects")).select("line_no", "reason").collect() == [(4, "tweetid")]
