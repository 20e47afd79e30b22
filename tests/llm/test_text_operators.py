"""The operators for training text on small tables with nulls, empty and repeated rows and clashing columns."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chirpline.llm import jaccard_join, language_model
from chirpline.llm.fingerprints import likeness, with_fingerprint, with_next_row
from chirpline.llm.jaccard_join import similar_groups
from chirpline.llm.language_model import score_texts
from chirpline.llm.line_rules import with_line_rules
from chirpline.llm.mixing import mix
from chirpline.llm.packing import bin_completion, pack, token_ids
from chirpline.llm.preferences import preference_pairs
from corpus_pipeline import keep_one_of_each_group

DOC = "doc_id long, text string, source string"


def prose(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(400)}" for _ in range(words)]


def edited(words: list[str], places: list[int]) -> str:
    return " ".join("new" if i in places else w for i, w in enumerate(words))


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank and short texts, copies, and near copies of one text."""
    base = prose(1, 300)
    rows = [(1, None, None), (2, "", "a"), (3, " \t\n", "a"), (4, "two words", "b"), (5, "Two words", "b"), (6, " ".join(base), "b"),
            (7, edited(base, [10]), "b"), (8, edited(base, list(range(0, 300, 6))), None), (9, " ".join(prose(2, 300)), "c")]
    return spark.createDataFrame(rows, DOC)


def test_fingerprints_estimate_common_shingles(odd):
    prints = with_fingerprint(odd.withColumn("print", F.lit(1)), "text", "print")
    a, b = prints.alias("a"), prints.alias("b")
    pairs = a.join(b, F.col("a.doc_id") < F.col("b.doc_id")).select("a.doc_id", "b.doc_id", likeness(F.col("a.print"), F.col("b.print")))
    near = {(x, y): n for x, y, n in pairs.collect()}
    assert near[1, 2] == near[2, 3] == near[4, 5] == 1 and near[1, 4] < 0.2
    assert near[6, 7] == pytest.approx(291 / 301, abs=0.08) and near[6, 9] < 0.12


def test_next_row_wraps_around_and_keeps_every_row(spark):
    rows = spark.createDataFrame([(i * 7, f"t{i}") for i in range(50)] + [(None, "last")], "k long, t string")
    found = {r["t"]: r["next_t"] for r in with_next_row(rows, "k", ["t"]).collect()}
    assert found == {f"t{i}": f"t{i + 1}" for i in range(49)} | {"t49": "last", "last": "t0"}


def test_similar_groups_match_brute_force(odd):
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_groups(odd).collect()}
    assert found[1] == (0, 1) and found[2] == (0, 2) and found[3] == (0, 3)
    assert found[4] == (1, 4) and found[5] == (1, 4)
    assert found[6][1] == found[7][1] == 6 and found[8][1] == 8 and found[9][1] == 9


def test_copies_below_the_threshold_are_not_compared_pair_by_pair(spark, monkeypatch):
    base, pairs, keep = prose(6, 200), [], jaccard_join.keep_table
    changed = [random.Random(i).sample(range(5, 195, 4), 3) for i in range(60)]
    rows = [(i, " ".join(f"own{i}_{j}" if j in places else w for j, w in enumerate(base))) for i, places in enumerate(changed)]

    def counted(df):
        kept = keep(df)
        if kept.columns[:2] == ["a", "b"]:
            pairs.append(kept.count())
        return kept

    monkeypatch.setattr(jaccard_join, "keep_table", counted)
    found = similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), words=4, percent=85).collect()
    sets = [{tuple(w[i:i + 4]) for i in range(len(w) - 3)} for w in (text.split() for _, text in rows)]
    linked = sum(100 * len(x & y) >= 85 * len(x | y) for i, x in enumerate(sets) for y in sets[:i])
    assert linked == 0 and all(r["component_id"] == r["doc_id"] for r in found)
    assert max(pairs) < len(rows)


def test_chains_of_near_copies_are_one_group(spark):
    base = prose(5, 400)
    steps = [edited(base, [20 * j for j in range(i)]) for i in range(16)]
    rows = spark.createDataFrame(list(enumerate(steps)), "doc_id long, text string")
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, steps)]
    label = list(range(len(sets)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if 100 * len(x & y) >= 80 * len(x | y):
                label = [min(label[i], label[j]) if n in (label[i], label[j]) else n for n in label]
    assert {r["doc_id"]: r["component_id"] for r in similar_groups(rows).collect()} == dict(enumerate(label))


def test_one_document_of_each_group_is_kept(spark):
    texts = [" ".join(prose(i, 100)) for i in range(4)]
    rows = [(1, texts[0], "a"), (1, texts[0], "a"), (2, texts[0], "a"), (None, texts[0], "a"), (None, texts[1], "a"), (None, texts[1], "a"), (3, texts[2], "a"), (None, texts[3], "a")]
    kept = keep_one_of_each_group(spark, spark.createDataFrame(rows, DOC), "").collect()
    assert Counter((r["doc_id"], r["text"]) for r in kept) == Counter([(1, texts[0]), (None, texts[1]), (3, texts[2]), (None, texts[3])])


def test_line_rules_remove_noise_and_keep_clean_text(spark):
    clean = " ".join(prose(3, 40)) + "."
    rows = [(1, clean), (2, clean + "\nHome | News | About"), (3, "Buy!! now!! cheap!! " * 9), (4, "again " * 50), (5, None), (6, clean + "\nAll rights reserved"),
            (7, clean + " Every site has a privacy policy.")]
    found = {r["doc_id"]: r for r in with_line_rules(spark.createDataFrame(rows, "doc_id long, text string").withColumn("rules", F.lit(0))).collect()}
    assert [found[i]["rules"]["kept"] for i in range(1, 8)] == [True, True, False, False, False, True, True]
    assert found[2]["rules"]["cleaned"] == found[6]["rules"]["cleaned"] == clean
    assert found[4]["rules"]["n_repeat_words"] == 50 and found[5]["rules"]["n_words"] == 0


def test_mix_comes_near_targets(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(["a", "a", "a", "b", None]), rng.randrange(1, 200)) for i in range(2000)]
    found = mix(spark.createDataFrame(rows, "doc_id long, source string, size long").withColumn("target", F.lit("x")))
    sums = found.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"), F.max("copies").alias("most"))
    for r in sums.collect():
        assert r["taken"] == pytest.approx(r["target"], rel=0.01) and r["most"] <= 3
    assert found.count() == 2000 and mix(spark.createDataFrame([], "doc_id long, source string, size long")).count() == 0


def test_mix_leaves_no_document_that_fits(spark):
    rng = random.Random(8)
    rows = [(i // 2 if i < 40 else i, rng.choice(["a", "b", "c", None]), int(rng.paretovariate(0.7) * 20)) for i in range(300)]
    found = mix(spark.createDataFrame(rows, "doc_id long, source string, size long")).toPandas()
    found["source"] = found["source"].fillna("none")
    for _, docs in found.groupby("source"):
        left = docs["target"].iloc[0] - (docs["size"] * docs["copies"]).sum()
        spare = docs[docs["copies"] == docs["copies"].min()].groupby("doc_id")["size"].sum()
        assert left >= 0 and (docs["copies"].nunique() == 1 or spare.min() > left)


def test_bins_are_full_and_few():
    rng = random.Random(6)
    lengths = [rng.randrange(1, 60) for _ in range(400)]
    bins = bin_completion(lengths, 100)
    assert sorted(x for b in bins for x in b) == sorted(lengths) and max(map(sum, bins)) <= 100
    assert len(bins) == -(-sum(lengths) // 100)
    assert len(bin_completion([6, 6, 5, 5, 5, 3], 15)) == 2


def test_packed_pieces_cover_each_document(odd):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = pack(odd, tokenizer, sequence=64).toPandas()
    assert set(rows["doc_id"]) == set(range(1, 10)) and rows[rows["doc_id"] == 1]["length"].tolist() == [1]
    for _, pieces in rows.sort_values("piece").groupby("doc_id"):
        assert (pieces["start"] == pieces["length"].cumsum() - pieces["length"]).all()
    for _, pieces in rows.sort_values("offset").groupby("sequence_id"):
        assert (pieces["offset"] == pieces["length"].cumsum() - pieces["length"]).all() and pieces["length"].sum() <= 64


def test_language_model_prefers_what_it_has_seen(odd):
    scores = {r["doc_id"]: r for r in score_texts(odd, F.col("doc_id").isin(7, 9)).collect()}
    assert scores[1]["n_tokens"] == 1 and scores[6]["n_known"] == 301
    assert scores[7]["score"] > scores[9]["score"] and all(r["score"] < 0 for r in scores.values())


def test_language_model_matches_a_direct_count(spark):
    many = [f"v{i}" for i in range(60_000)]
    texts = [" ".join(many), " ".join(many[::-1]), "rare v7 v8", "v5 rare v9", "v5 v6 unknown", "rare v7", None]
    table = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], DOC).repartition(3, "doc_id")
    found = {r["doc_id"]: r for r in score_texts(table, F.col("doc_id") > 2).collect()}
    words = [["", *(t or "").split(), ""] for t in texts]
    counts = Counter(w for t in words[:3] for w in t[1:])
    pairs = Counter(p for t in words[:3] for p in zip(t, t[1:]))
    total = sum(counts.values())

    def score(context: str, word: str) -> float:
        weight = 1 + counts[context] ** 0.95
        return math.log10((pairs[context, word] + weight * max(1, counts[word]) / (total + 1)) / (counts[context] + weight))

    for i, t in enumerate(words):
        assert found[i]["n_known"] == sum(counts[w] > 0 for w in t[1:]) and found[i]["train_tokens"] == total
        assert found[i]["base_score"] == pytest.approx(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in t[1:]))
        assert found[i]["score"] == pytest.approx(sum(map(score, t, t[1:])), abs=0.0002 * len(t))


def test_language_model_has_more_shards_for_more_text(spark, monkeypatch):
    score_shard = language_model._score_shard

    def score_small_shard(rows):
        assert rows["words"].map(len).sum() <= 4 * 2000
        return score_shard(rows)

    monkeypatch.setattr(language_model, "PART", 1000)
    monkeypatch.setattr(language_model, "_score_shard", score_small_shard)
    table = spark.createDataFrame([(i, " ".join(prose(i, 500)), "a") for i in range(40)], DOC)
    assert score_texts(table, F.lit(False)).count() == 40


def test_language_model_sends_few_bytes_for_a_bigram(spark, monkeypatch):
    score_shard = language_model._score_shard

    def score_packed_shard(rows):
        found = score_shard(rows)
        sent = sum(rows[c].map(len).sum() for c in rows.columns if rows[c].dtype == object)
        contexts, bigrams = rows["contexts"].map(len).sum() // 8, rows["words"].map(len).sum() // 4
        # Besides the hashes, and for the answer, hardly more than a byte each.
        assert sent < 9 * contexts + 5 * bigrams and found["pairs"].map(len).sum() < bigrams
        return found

    monkeypatch.setattr(language_model, "_score_shard", score_packed_shard)
    table = spark.createDataFrame([(i, " ".join(prose(i, 5000)), "a") for i in range(8)], DOC)
    assert score_texts(table, F.col("doc_id") == 3).count() == 8


def test_preferences_share_one_prompt(spark):
    # Made-up chat turns.
    rows = [(1, side, 0, "user", "Hi") for side in (True, False)] + [(1, True, 1, "assistant", "Yes"), (1, False, 1, "assistant", None), (2, True, 0, None, "Only")]
    found = {r["pair_id"]: r for r in preference_pairs(spark.createDataFrame(rows, "pair_id long, is_chosen boolean, turn int, role string, text string")).collect()}
    one = found[1]
    assert one["prompt"] == "<|user|>\nHi<|end|>\n" and one["prompt_turns"] == 1
    (start, end), = one["chosen_mask"]
    assert one["chosen"][start:end] == "Yes<|end|>\n" and len(one["rejected_mask"]) == 1
    assert found[2]["prompt"] == "" and found[2]["rejected"] == ""


def test_token_ids_are_the_tokenizers(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["", " \t", "Hello, world. it's 42", "end<|endoftext|> here", "no <|ENDOFTEXT|> <| end", "a  b\u00a0c\u3000d É e\u0301", "x.y,z..", "日本語 🙂🙂"]
    texts += [" ".join(prose(i, 50)) for i in range(5)]
    tokenizer = Tokenizer.from_file(path)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in token_ids(texts, path)] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    packed = pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path).collect()
    expected = {i: np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 1], "<u4").tobytes() for i, t in enumerate(texts)}
    assert {r["doc_id"]: (r["length"], r["ids_crc32"]) for r in packed} == {i: (len(ids) // 4, zlib.crc32(ids)) for i, ids in expected.items()}
