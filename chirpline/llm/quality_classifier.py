"""Quality classifier: attention-based multiple-instance learning on passages.

Only whole documents are labelled, so a document is a bag of passages.  Every passage is
encoded from how its characters follow each other by kind (letters, capitals, marks,
spaces and so on) and how often its words repeat; gated attention learns from the
document labels how much each passage counts, and a logistic layer scores the weighted
sum of the encodings.  No language is assumed.

The model is fitted on the Spark driver with at most ``SAMPLE`` labelled documents, drawn
by a hash of their ids.  Every text is scored whole, passage by passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from chirpline.llm.text import documents
from chirpline.sources.tables import read_table

SAMPLE = 4000
#: Longer documents are not drawn for fitting, which bounds what the Spark driver holds.
SAMPLE_CHARS = 20_000
PASSAGE = 400
HIDDEN = 16

# Kinds of bytes: 0 other, 1 small letter, 2 capital, 3 digit, 4 blank, 5 line break, 6 comma, 7 full stop,
# 8 ! and ?, 9 quotes and apostrophe, 10 brackets, 11 - and :, 12 | and bullets, 13 # * $ % &, 14 < > = _ ~ ^, 15 beyond ASCII.
_KIND = np.zeros(256, np.int64)
for _number, _members in enumerate([
    b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r", b",", b".", b"!?", b"'\"",
    b"()[]{}", b"-:;", b"|", b"#*$%&", b"<>=_~^+", bytes(range(128, 256)),
], start=1):
    _KIND[list(_members)] = _number
INPUTS = 16 * 16 + 2


def passages(text: str | None) -> np.ndarray:
    """One row of inputs per passage of 400 characters; an empty text has one passage."""
    text = text or ""
    parts = [text[i:i + PASSAGE] for i in range(0, len(text), PASSAGE)] or [""]
    rows = np.zeros((len(parts), INPUTS), np.float32)
    for row, part in zip(rows, parts):
        kinds = _KIND[np.frombuffer(part.encode("utf-8", "surrogatepass"), np.uint8)]
        row[:256] = np.sqrt(np.bincount(kinds[:-1] * 16 + kinds[1:], minlength=256) / max(1, len(kinds)))
        found = part.split()
        row[256] = 1 - len(set(found)) / max(1, len(found))
        row[257] = 1 - len(part) / PASSAGE
    return rows


class AttentionModel:
    """Passage encoder, gated attention and logistic layer, with their gradients, in numpy."""

    def __init__(self, seed: int = 5) -> None:
        rng = np.random.default_rng(seed)
        shapes = {"w": (INPUTS, HIDDEN), "b": (HIDDEN,), "v": (HIDDEN, HIDDEN), "u": (HIDDEN, HIDDEN), "a": (HIDDEN,), "c": (HIDDEN,), "d": (1,)}
        self.p = {k: rng.normal(0, 0.3 if len(s) > 1 or k in "ac" else 0, s) for k, s in shapes.items()}

    def forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Logits of the documents whose passages begin at ``starts`` in ``x``, with what the gradients need."""
        p = self.p
        bag = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(x))))
        h = np.tanh(x @ p["w"] + p["b"])
        t, g = np.tanh(h @ p["v"]), 1 / (1 + np.exp(-h @ p["u"]))
        e = (t * g) @ p["a"]
        e = np.exp(e - np.maximum.reduceat(e, starts)[bag])
        weight = e / np.add.reduceat(e, starts)[bag]
        z = np.add.reduceat(weight[:, None] * h, starts)
        return {"bag": bag, "h": h, "t": t, "g": g, "weight": weight, "z": z, "logit": z @ p["c"] + p["d"]}

    def gradients(self, x: np.ndarray, starts: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        p, s = self.p, self.forward(x, starts)
        bag, h, t, g, weight = s["bag"], s["h"], s["t"], s["g"], s["weight"]
        miss = (1 / (1 + np.exp(-s["logit"])) - y) / len(y)
        to_z = miss[:, None] * p["c"]
        to_weight = (to_z[bag] * h).sum(1)
        to_e = weight * (to_weight - np.add.reduceat(weight * to_weight, starts)[bag])
        to_t, to_u = np.outer(to_e, p["a"]) * g * (1 - t * t), np.outer(to_e, p["a"]) * t * g * (1 - g)
        to_h = (to_z[bag] * weight[:, None] + to_t @ p["v"].T + to_u @ p["u"].T) * (1 - h * h)
        return {
            "w": x.T @ to_h, "b": to_h.sum(0), "v": h.T @ to_t, "u": h.T @ to_u, "a": (t * g).T @ to_e,
            "c": s["z"].T @ miss, "d": miss.sum(keepdims=True),
        }

    def fit(self, bags: list[np.ndarray], y: np.ndarray, steps: int = 1200, batch: int = 64, rate: float = 0.01) -> None:
        """Adam on random batches of documents, with both labels in equal shares."""
        rng = np.random.default_rng(11)
        sides = [np.flatnonzero(y == side) for side in (0, 1)]
        mean, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for step in range(1, steps + 1):
            chosen = np.concatenate([rng.choice(side, batch // 2) for side in sides if len(side)])
            starts = np.cumsum([0] + [len(bags[i]) for i in chosen[:-1]])
            for k, g in self.gradients(np.concatenate([bags[i] for i in chosen]), starts, y[chosen]).items():
                mean[k] += 0.1 * (g + 1e-5 * self.p[k] - mean[k])
                square[k] += 0.001 * (g * g - square[k])
                self.p[k] -= rate * (1 - 0.9 * step / steps) * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)

    def score(self, texts: pd.Series) -> np.ndarray:
        """Probability of label 1; texts are scored one at a time, so a long one needs no more than its own passages."""
        return np.array([1 / (1 + np.exp(-self.forward(passages(t), np.array([0]))["logit"][0])) for t in texts])


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn: Column, most: int, chars: int) -> pd.DataFrame:
    """``text`` and ``label`` of up to ``most`` labelled documents with at most ``chars`` characters.

    They come first by a hash of their ids among the labels that ``learn`` allows.  Null ids and labels are left out.
    """
    drawn = (
        labels.where(F.col(label).isNotNull() & learn).select("doc_id", F.col(label).cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    )
    short = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where(F.length("text") <= chars)
    found = short.join(F.broadcast(drawn), "doc_id").toPandas()  # at most ``most`` small rows are broadcast
    return found.sort_values(["doc_id", "text"], ignore_index=True)


def fit_quality(docs: DataFrame, labels: DataFrame, learn: Column) -> AttentionModel:
    """A model of ``labels.quality``, fitted on a sample of the rows for which ``learn`` holds.

    Without labelled documents it scores everything 0.5.
    """
    rows = labelled_sample(docs, labels, "quality", learn, SAMPLE, SAMPLE_CHARS)
    model = AttentionModel()
    if len(rows):
        model.fit([passages(t) for t in rows["text"]], rows["label"].to_numpy())
    else:
        model.p["c"][:] = 0
    return model


def with_score(df: DataFrame, model, text: str = "text", name: str = "score") -> DataFrame:
    """``df`` with the model's score of column ``text`` as ``name``; null texts count as empty."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(texts))

    return df.withColumn(name, score(F.col(text)))


def id_remainder(divisor: int) -> Column:
    """Remainder of the CRC-32 of ``doc_id`` as text; it deals documents into folds.  Null ids are in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(0)) % divisor


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score of every document; a third of the documents is held out from fitting."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    model = fit_quality(docs, read_table(spark, data_dir, "labels"), id_remainder(3) != 1)
    scored = with_score(docs, model).select("doc_id", (id_remainder(3) == 1).alias("held_out"), "score")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
