"""Toxicity: a support vector machine on a subsequence string kernel.

The kernel compares strings by the letter triples they have in common, in order but with
gaps: a triple counts less the wider it is spread, so "idxiot" and "i.d.i-o.t" still
contain most of "idiot".  Words are compared with a few landmark strings only (the Nyström
method), which turns the kernel into a short vector; a sentence takes the best match of
its words with each landmark.  Landmarks are the words and word beginnings most typical
of documents with the label.

Labels mark whole documents, and one toxic sentence makes a document toxic.  Training
begins with all sentences that resemble a landmark, fits the machine on these against all
sentences of the clean documents, and keeps only the most toxic ones for the next turn.
A document's score follows from its most toxic sentence and from how many are toxic.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from chirpline.llm.quality_classifier import id_remainder, labelled_sample, with_score
from chirpline.llm.text import documents
from chirpline.sources.tables import read_table

SAMPLE = 8000
SAMPLE_CHARS = 6_000
LANDMARKS = 48
DECAY = 0.7
SPAN = 5
#: Share of a landmark's weight that a word must contain; below it counts as unlike the landmark.
FLOOR = 0.6
#: Landmarks of up to three letters stand for the whole word; longer words that contain one stay below this.
WHOLE = 0.999
MAX_WORD = 40

_LETTERS = "abcdefghijklmnopqrstuvwxyz"
# 1 to 26 are a to z, 27 to 57 share the letters up to U+2FFF, 0 is no letter; 58 and 59 mark the ends of a word.
# Characters from U+3000 up have codes of their own above these.
_CODE = 27 + np.arange(0x3000) % 31
_CODE[:0xC0] = 0
_CODE[[ord(c) for c in _LETTERS]] = np.arange(1, 27)
_CODE[[ord("^"), ord("$")]] = 58, 59
_TRIPLES = 1 << 15
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n+")
_SPELLED = re.compile(r"(?<!\S)(?:\S ){2,}\S(?!\S)")
_UNSPACED = re.compile("[\u3005-\u3007\u3040-\u30ff\u3400-\u9fff\uac00-\ud7a3\uf900-\ufaff\U00020000-\U0003ffff]+")
_GAPS = [(i, j) for i in range(1, SPAN - 1) for j in range(1, SPAN - i)]


def _with_pairs(text: str) -> str:
    """Chinese, Japanese and Korean with every two neighbouring characters as a word, since blanks do not part words there."""
    if text.isascii():
        return text
    return _UNSPACED.sub(lambda m: f" {' '.join(m[0][i:i + 2] for i in range(max(1, len(m[0]) - 1)))} ", text)


def sentences(text: str | None) -> list[list[str]]:
    """Words of each sentence in lower case; letters set apart by blanks are one word."""
    joined = _SPELLED.sub(lambda m: m[0].replace(" ", ""), (text or "").lower())
    found = [s.split() for s in _SENTENCE_END.split(_with_pairs(joined))]
    if any(len(max(s, key=len, default="")) > MAX_WORD for s in found):
        # Long strings without a blank are looked at in overlapping parts.
        found = [[w[i:i + MAX_WORD] for w in s for i in range(0, len(w), MAX_WORD // 2) if not i or i + MAX_WORD // 2 < len(w)] for s in found]
    return found


def _triples(strings: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letter triples of strings with their weights: the string's number, the triple's code and the weight.

    Characters other than letters do not count.  "^" stands for the beginning of a word, "$" for its end.
    """
    characters = np.frombuffer("".join(strings).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    points = np.where(characters < len(_CODE), _CODE[np.minimum(characters, len(_CODE) - 1)], 64 + characters * 2654435761 % (1 << 20))
    letters = np.flatnonzero(points)
    row = np.repeat(np.arange(len(strings)), [*map(len, strings)])[letters]
    # Of each string, the first MAX_WORD letters count.
    first = np.arange(len(row)) - np.searchsorted(row, row) < MAX_WORD
    row, points = row[first], points[letters[first]]
    number, code, weight = [], [], []
    for i, j in _GAPS:
        at = np.flatnonzero(row[i + j:] == row[:max(0, len(row) - i - j)])
        number.append(row[at])
        code.append(((points[at] * 64 + points[at + i]) * 64 + points[at + i + j]) * 40503 % 262139 % _TRIPLES)
        weight.append(np.full(len(at), DECAY ** (i + j - 2)))
    return np.concatenate(number), np.concatenate(code), np.concatenate(weight)


def kernel_vectors(strings: list[str]) -> np.ndarray:
    """Each string's weights by letter triple; their products are the kernel."""
    number, code, weight = _triples(strings)
    out = np.zeros((len(strings), _TRIPLES), np.float32)
    np.maximum.at(out, (number, code), weight)
    return out


def _inside(word: str) -> str:
    return f"^{word.replace('^', '').replace('$', '')}$"


def _is_short(landmark: str) -> bool:
    return landmark.endswith("$") and len(landmark) <= 5


class ToxicityModel:
    """Landmarks, the machine's weights and the calibration of its output."""

    def __init__(self, landmarks: list[str]) -> None:
        marks = kernel_vectors(landmarks or ["^"])
        self.marks = marks / np.maximum((marks**2).sum(1, keepdims=True), 1e-9)  # 1 for a word that contains the whole landmark
        self.floor = np.array([WHOLE if _is_short(m) else FLOOR for m in landmarks or ["^"]])
        self.most = self.marks.max(0)
        self.columns = np.ascontiguousarray(self.marks.T)
        values, vectors = np.linalg.eigh(self.marks @ marks.T + marks @ self.marks.T)
        self.whiten = vectors / np.sqrt(np.maximum(values, 0.1)) @ vectors.T
        self.weights, self.bias, self.scale = np.zeros(len(self.marks)), 0.0, np.zeros(3)
        self.known: dict[str, np.ndarray | None] = {}

    def _learn_words(self, words: list[str]) -> None:
        """Likeness of new words to the landmarks; None for words unlike all of them."""
        self.known.update(dict.fromkeys(words))
        for start in range(0, len(words), 5000):
            part = words[start:start + 5000]
            number, code, weight = _triples([_inside(w) for w in part])
            # No landmark can be closer than if it had the largest weight of all at every triple.
            reach = np.bincount(number, weight * self.most[code], len(part))
            some = (reach >= FLOOR)[number]
            number, code, weight = number[some], code[some], weight[some]
            order = np.lexsort((-weight, code, number))
            number, code, weight = number[order], code[order], weight[order]
            first = np.append(True, (number[1:] != number[:-1]) | (code[1:] != code[:-1]))[:len(number)]
            number, code, weight = number[first], code[first], weight[first]
            near, starts = np.unique(number, return_index=True)
            if len(near):
                rows = np.add.reduceat(weight[:, None] * self.columns[code], starts)
                for i in np.flatnonzero((rows >= self.floor).any(1)):
                    self.known[part[near[i]]] = np.where(rows[i] >= self.floor, rows[i], 0)

    def vectors(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """Per text the kernel vectors of its sentences; those unlike any landmark share one of zeros."""
        for start in range(0, len(texts), 500):
            found = [sentences(t) for t in texts[start:start + 500]]
            words = set().union(*(s for text in found for s in text))
            if len(self.known) + len(words) > 500_000:
                self.known.clear()
            if new := words.difference(self.known):
                self._learn_words(list(new))
            near = {w: v for w in words if (v := self.known[w]) is not None}
            for text in found:
                rows = [np.max([near[w] for w in s if w in near], axis=0) for s in text if not near.keys().isdisjoint(s)]
                yield np.array([np.zeros(len(self.marks)), *rows]) @ self.whiten

    def fit(self, bags: list[np.ndarray], y: np.ndarray, rounds: int = 4, steps: int = 600) -> None:
        """Choose sentences and minimise the hinge loss in turn, then calibrate on the documents."""
        clean = np.concatenate([b for b, label in zip(bags, y) if not label] or [np.zeros((1, len(self.weights)))])
        # Sentences unlike any landmark say nothing about what makes a document toxic.
        toxic = [near for b, label in zip(bags, y) if label and len(near := b[np.abs(b).max(1) > 1e-6])]
        for turn in range(rounds if toxic else 0):
            chosen = [b if not turn else b[(score := b @ self.weights) >= min(score.max(), -self.bias)] for b in toxic]
            x = np.concatenate([clean, *chosen])
            toxic_rows = len(x) - len(clean)
            side = np.repeat([-1.0, 1.0], [len(clean), toxic_rows])
            share = np.where(side > 0, 0.5 / toxic_rows, 0.5 / len(clean))
            w, c = np.zeros_like(self.weights), 0.0
            for step in range(steps):
                wrong = share * side * (side * (x @ w + c) < 1)
                rate = 4 / (1 + 0.02 * step)
                w, c = w + rate * (x.T @ wrong - 0.0005 * w), c + rate * wrong.sum()
            self.weights, self.bias = w, c
        x = np.array([self._summary(b) for b in bags])
        for _ in range(6000):
            miss = y - 1 / (1 + np.exp(-x @ self.scale))
            self.scale = self.scale + x.T @ miss / len(y)

    def _summary(self, sentence_vectors: np.ndarray) -> np.ndarray:
        """Output for the most toxic sentence, how many sentences are toxic (as a logarithm), and 1."""
        out = sentence_vectors @ self.weights + self.bias
        return np.array([max(out.max(), -1.0), np.log1p((out > 0).sum()), 1.0])

    def score(self, texts: pd.Series) -> np.ndarray:
        x = np.array([self._summary(v) for v in self.vectors(list(texts))]).reshape(-1, 3)
        return 1 / (1 + np.exp(-x @ self.scale))


def _stems(word: str) -> list[str]:
    """The word itself and its beginnings of four to six letters."""
    return [f"^{word}$", *[f"^{word[:n]}" for n in (4, 5, 6) if len(word) >= n]]


def typical_strings(texts: list[str], y: np.ndarray, most: int = LANDMARKS) -> list[str]:
    """Words and word beginnings that set documents with the label apart, the clearest first.

    A string counts in as many documents as it has different neighbours, at most, so copies
    of one document do not make its words typical.  Strings that begin like one already
    chosen are left out.
    """
    toxic, clean, around = Counter(), Counter(), defaultdict(set)
    for text, label in zip(texts, y):
        found = ["", *re.findall(r"[^\W\d_]+", _with_pairs(text.lower())), ""]
        (toxic if label else clean).update({s for w in set(found) if w for s in _stems(w)})
        if label:
            for before, word, after in zip(found, found[1:], found[2:]):
                for s in _stems(word):
                    around[s].add((before, after))
    n_toxic, n_clean = max(1, int(y.sum())), max(1, int(len(y) - y.sum()))
    gain = {}
    for string, n in toxic.items():
        n = min(n, len(around[string]))
        if n > 2 and n / n_toxic > 10 * clean[string] / n_clean:
            gain[string] = (n - np.sqrt(n)) / n_toxic - clean[string] / n_clean
    chosen: list[str] = []
    start = lambda s: s if _is_short(s) else s.rstrip("$")  # a short word is not the beginning of others
    for string in sorted(gain, key=lambda s: (-gain[s], -len(s), s)):
        if not any(string.startswith(start(c)) or c.startswith(start(string)) for c in chosen):
            chosen.append(string)
            if len(chosen) == most:
                break
    return chosen


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn: Column) -> ToxicityModel:
    """A model of ``labels.toxic``, fitted on a sample of the rows for which ``learn`` holds.

    At most ``SAMPLE`` documents of at most ``SAMPLE_CHARS`` characters are drawn; without any,
    every text scores 0.5.
    """
    rows = labelled_sample(docs, labels, "toxic", learn, SAMPLE, SAMPLE_CHARS)
    y = rows["label"].to_numpy()
    model = ToxicityModel(typical_strings(rows["text"].tolist(), y))
    if len(rows):
        model.fit(list(model.vectors(rows["text"].tolist())), y)
    model.known.clear()
    return model


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score of every document; a fifth of the documents is held out from fitting."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"), id_remainder(5) != 0)
    scored = with_score(docs, model).select("doc_id", (id_remainder(5) == 0).alias("held_out"), "score")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
