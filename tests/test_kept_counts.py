"""Counts that are kept up to date, in tables, streams and summaries, against counts of everything at once."""

from __future__ import annotations

import uuid
from datetime import date, datetime, timedelta

import pytest
from chirpline.plans import activity, tables
from chirpline.sources.tables import areas


def lines(spark, file: str, users: str):
    """A made-up file with a tweet per letter."""
    text = [f'{{"usr": "{u}", "tstamp": "2026-03-{14 + i % 2} 10:00:00"}}' for i, u in enumerate(users)] + ['{"usr": null, "tstamp": "2026-03-14"}', '{"usr": "a"}', "{bad"]
    return spark.createDataFrame([(file, i, t) for i, t in enumerate(text, 1)], "source_file string, line_no bigint, value string")


def test_user_counts_take_in_each_load_once(spark, monkeypatch):
    database = f"counts_{uuid.uuid4().hex[:8]}"
    found = lambda: {(r["usr"], r["day"].day): r["tweets"] for r in tables.update_user_counts(spark, database).collect()}
    tables.load_with_quarantine(spark, lines(spark, "one", "aab"), database)
    assert found() == found() == {("a", 14): 1, ("a", 15): 1, ("b", 14): 1}
    tables.load_with_quarantine(spark, lines(spark, "two", "acca"), database)
    append = tables.append_by_name

    def stop_at_the_end(rows, name):
        if name.endswith(tables.LOADS_TABLE):
            raise RuntimeError("stopped")
        append(rows, name)

    monkeypatch.setattr(tables, "append_by_name", stop_at_the_end)
    with pytest.raises(RuntimeError, match="stopped"):
        tables.update_user_counts(spark, database)
    with pytest.raises(RuntimeError, match="stopped"):
        tables.load_with_quarantine(spark, lines(spark, "three", "zz"), database)
    monkeypatch.undo()
    assert found() == found() == {("a", 14): 2, ("a", 15): 2, ("b", 14): 1, ("c", 14): 1, ("c", 15): 1}


def test_ranges_of_days_are_answered_from_summaries(spark):
    start = date(2026, 1, 1)
    # Some days have no tweets, and the first has no favourites.
    rows = [(start + timedelta(days=d), f"u{(i * 7 + d * 13) % 900}", None if d == 0 else (i * i) % 1000) for d in range(40) if d % 9 != 4 for i in range(d * 8 + 1)]
    tweets = spark.createDataFrame(rows, "day date, usr string, favourites bigint")
    found = {(r["last_day"], r["days"]): r for r in activity.rolling_activity(activity.summarise_days(tweets)).collect()}
    assert len(found) == 2 * len({day for day, _, _ in rows})
    for (last, days), r in found.items():
        own = [row for row in rows if last - timedelta(days=days) < row[0] <= last]
        users, rated = len({u for _, u, _ in own}), sorted(f for _, _, f in own if f is not None)
        assert r["tweets"] == len(own) and abs(r["users_estimate"] - users) <= max(2, 0.02 * users)
        if rated:
            assert sum(f < r["favourites_median"] for f in rated) <= 0.52 * len(rated)
            assert sum(f <= r["favourites_median"] for f in rated) >= 0.48 * len(rated)
        else:
            assert r["favourites_median"] is None
