"""Periodic runs and repeated strings against direct searches, whitening against a dense solution."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from chirpline.llm.periodic_runs import document_runs, with_runs
from chirpline.llm.repeated_strings import difference_cover, without_repeats
from chirpline.llm.whitening import fit_whitening, largest_eigenpairs, whole_numbers, with_whitened


def runs_of(words: list[str]) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, by comparing all words at all distances."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        begin = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                part = words[begin:i + q]
                smaller = any(part[r:] == part[:-r] for r in range(1, q))
                if len(part) >= max(6, 4 * q) and not smaller:
                    found.append((begin, len(part), q))
                begin = i + 1
    return sorted(found, key=lambda x: (x[0], x[2]))


def test_runs_match_direct_search(spark):
    rng = random.Random(5)
    texts = [None, "", " \t", "one", "a a a a a", "A a A a A a A a", "x " * 3000]
    for _ in range(250):
        words: list[str] = []
        for _ in range(rng.randrange(6)):
            part = [f"w{rng.randrange(rng.choice([2, 9]))}" for _ in range(rng.randrange(1, rng.choice([4, 12, 50])))]
            words += (part * rng.choice([1, 2, 4, 5, 9]))[:rng.randrange(1, 400)]
        texts.append(" ".join(words))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    for row in with_runs(docs).collect():
        words = (texts[row["doc_id"]] or "").split()
        expected = runs_of(words)
        again = {i for start, length, q in expected for i in range(start + q, start + length)}
        assert [tuple(r) for r in row["runs"]] == expected
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in again)


def test_the_run_of_most_periods_leads_and_ties_go_to_the_first(spark):
    docs = spark.createDataFrame([(1, "a b " * 4 + "- " + "c " * 6 + "+ " + "d " * 6), (2, "no run"), (None, None)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in document_runs(docs).collect()}
    assert tuple(found[1])[1:6] == (3, 9, 6, 1, 6000)
    assert tuple(found[2])[1:6] == tuple(found[None])[1:6] == (0, None, None, None, None)
    assert document_runs(docs.limit(0)).count() == 0


@pytest.mark.parametrize("most", [1, 13, 80, 200, 700])
def test_difference_cover_has_every_difference(most):
    modulus, cover = difference_cover(most)
    assert modulus <= most and {(a - b) % modulus for a in cover for b in cover} == set(range(modulus))


@pytest.mark.parametrize("length", [8, 40, 180])
def test_removed_bytes_match_direct_search(spark, length):
    rng = random.Random(length)
    pool = ["".join(rng.choice("abcé 日") for _ in range(rng.randrange(1, 3 * length))) for _ in range(12)]
    texts = [None, "", "ab" * length] + [
        "".join(rng.choice(pool) if rng.random() < 0.5 else "".join(rng.choices("xyz", k=rng.randrange(20))) for _ in range(rng.randrange(8)))
        for _ in range(90)
    ]
    texts.append(texts[-1])
    data = [(t or "").encode() for t in texts]
    places: dict[bytes, list[tuple[int, int]]] = {}
    for t, x in enumerate(data):
        for i in range(len(x) - length + 1):
            places.setdefault(x[i:i + length], []).append((t, i))
    gone = [set() for _ in data]
    for found in places.values():
        for t, i in found if len(found) > 1 else []:
            gone[t].update(range(i, i + length))

    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, rest string").repartition(5)
    rows = without_repeats(docs, "text", length).collect()
    assert len(rows) == len(texts) and any(gone)
    for row in rows:
        own = gone[row["doc_id"]]
        assert row["rest"] == bytes(c for i, c in enumerate(data[row["doc_id"]]) if i not in own)
        assert {i for s in row["removed"] for i in range(s["start"], s["start"] + s["length"])} == own
        assert len(row["removed"]) == sum(i - 1 not in own for i in own)


def test_no_documents_have_no_repeats(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_eigenpairs_match_dense_solution():
    spread = np.random.default_rng(3).standard_normal((900, 120)) * np.linspace(3, 0.1, 120)
    matrix = spread.T @ spread
    values, vectors = largest_eigenpairs(lambda u: matrix @ u, 120, 8)
    expected, axes = np.linalg.eigh(matrix)
    assert np.allclose(values, expected[::-1][:8], rtol=1e-13)
    assert np.allclose(np.abs((vectors * axes[:, ::-1][:, :8]).sum(axis=0)), 1, atol=1e-12)


def test_whitening_leaves_unit_covariance_over_distinct_vectors(spark):
    rng = np.random.default_rng(1)
    x = np.round(rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6)), 3)
    x[:, 5] = 2  # a direction in which nothing differs
    rows = [(i, v) for i, v in enumerate(x.tolist())] + [(900, x[0].tolist()), (901, None), (902, [None] * 6), (903, [float("nan")] * 6), (904, [float("inf")] * 6)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").select("vec_id", whole_numbers(F.col("embedding")).alias("x")).where("x IS NOT NULL")
    model = fit_whitening(df.select("x"), 6)
    whole = np.floor(x * 64).astype(int) + 1_000_000
    distinct = np.unique(whole, axis=0)
    assert model.n == len(distinct) and model.sums.tolist() == distinct.sum(axis=0).tolist()
    assert len(model.values) == 5 and model.identity_error < 1e-9 and model.explained.sum() == pytest.approx(1)
    found = {r["vec_id"]: r["whitened"] for r in with_whitened(df, "x", model).collect()}
    assert set(found) == {*range(300), 900} and found[900] == pytest.approx(found[0])
    every = np.array([found[int(np.flatnonzero((whole == v).all(axis=1))[0])] for v in distinct])
    assert np.allclose(np.cov(every.T, bias=True), np.eye(5), atol=1e-9)


def test_whitening_of_no_or_equal_vectors(spark):
    empty = spark.createDataFrame([], "x array<long>")
    assert fit_whitening(empty) is None
    same = spark.createDataFrame([([5, 6],), ([5, 6],)], "x array<long>")
    model = fit_whitening(same)
    assert model.n == 1 and not len(model.values) and [r["whitened"] for r in with_whitened(same, "x", model).collect()] == [[], []]
