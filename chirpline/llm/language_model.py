"""LM scoring with sharded Elias-Fano n-gram tries.

The model is a bigram model: the probability of a word after another is its share there,
smoothed with its overall probability.  Every word of the corpus has an overall probability
of its own; a word that was not learnt has that of one more occurrence.

Texts are read once, in chunks, and kept as word numbers.  Each chunk sends its distinct
words, with their counts, to where the same words of all chunks are added up, and gets the
sums back.  It then sends its distinct bigrams to shards and gets their counts back, from
which it works out the probabilities.  So no task needs all words or the whole model, and a word or bigram that is
common costs one entry a chunk.

A shard is a trie of two levels.  The first lists its contexts; monotone pointers,
in Elias-Fano code, lead to each context's range in the second, which holds the words that
follow in order, with their counts.  The levels are memory-mapped files, and
a bigram is found by searching within its context's range only.
"""

from __future__ import annotations

import json
import os
import tempfile
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from chirpline.llm.quality_classifier import id_remainder
from chirpline.llm.text import documents, hash_words, mix, words_of
from chirpline.session import keep_table

#: The bigrams of contexts that occur more often than this are spread over all shards.
COMMON = 50_000
#: Entries that one task adds up together, about.
PART = 1_000_000
#: A context that occurs n times is smoothed with as much weight as n to this power, which follows how many words come after it.
SPREAD = 0.95
_CHUNK_WORDS, _CHUNK_DOCS = 1_000_000, 30_000
_LOWEST, _STEPS = -14.0, 65_535
END = hash_words([b""])[0]  # the end of a text, also the context of its first word


def quantised(log_probability: np.ndarray) -> np.ndarray:
    """The nearest of 65,536 steps from the lowest log10 probability to 0."""
    return (1 - np.round((1 - np.maximum(log_probability, _LOWEST) / _LOWEST) * _STEPS) / _STEPS) * _LOWEST


class EliasFano:
    """A rising sequence of numbers in two parts: low bits as they are, high bits in unary."""

    def __init__(self, values: np.ndarray, folder: str, name: str) -> None:
        top = int(values[-1]) if len(values) else 0
        self.shift = np.uint64(max(0, (top // max(1, len(values))).bit_length() - 1))
        high = (values >> self.shift).astype(np.int64) + np.arange(len(values))
        bits = np.zeros((int(high[-1]) // 64 + 1) * 64 if len(high) else 64, np.uint8)
        bits[high] = 1
        low = values & ((np.uint64(1) << self.shift) - np.uint64(1))
        self.low = mapped(low.astype(np.min_scalar_type(int(low.max(initial=0)))), folder, f"{name}-low")
        self.high = mapped(np.packbits(bits).reshape(-1, 8), folder, f"{name}-high")
        self.ones = np.concatenate([[0], np.cumsum(bits.reshape(-1, 64).sum(1, dtype=np.int64))])

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        """The numbers at positions ``at``."""
        word = np.searchsorted(self.ones, at, side="right") - 1
        inside = np.cumsum(np.unpackbits(self.high[word], axis=1), axis=1, dtype=np.uint8) > (at - self.ones[word])[:, None]
        high = word * 64 + inside.argmax(1) - at
        return (high.astype(np.uint64) << self.shift | self.low[at].astype(np.uint64)).astype(np.int64)


def mapped(values: np.ndarray, folder: str, name: str) -> np.ndarray:
    """The values in a file of ``folder``, mapped into memory."""
    path = os.path.join(folder, f"{name}.npy")
    np.save(path, values)
    return np.load(path, mmap_mode="r")


class Trie:
    """Counts of words by context, from sorted bigrams."""

    def __init__(self, contexts: np.ndarray, words: np.ndarray, counts: np.ndarray, folder: str) -> None:
        first = np.flatnonzero(np.append(True, contexts[1:] != contexts[:-1])[:len(contexts)])
        self.contexts = mapped(contexts[first], folder, "contexts")
        self.pointers = EliasFano(np.append(first, len(contexts)).astype(np.uint64), folder, "pointers")
        self.words, self.counts = mapped(words, folder, "words"), mapped(counts, folder, "counts")

    def find(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The count of each bigram; 0 if it is not known."""
        if not len(self.contexts):
            return np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.contexts, contexts), len(self.contexts) - 1)
        low, end = self.pointers[at], self.pointers[at + 1]
        high = end.copy()
        while (open_ := low < high).any():
            middle = (low + high) // 2
            before = open_ & (self.words[np.minimum(middle, len(self.words) - 1)] < words)
            low, high = np.where(before, middle + 1, low), np.where(open_ & ~before, middle, high)
        place = np.minimum(low, len(self.words) - 1)
        known = (self.contexts[at] == contexts) & (low < end) & (self.words[place] == words)
        return np.where(known, self.counts[place], 0)


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers, all their first bytes before all second ones, which compresses better."""
    return zlib.compress(numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<i8").ravel()


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents some at a time: their distinct words, how often each is learnt, and the texts as numbers of these words."""
    rows, texts, held, number = [], [], 0, 0

    def chunk() -> pd.DataFrame:
        lengths = np.array([len(t) for t in texts], np.uint32)
        words, index, uses = np.unique(np.concatenate(texts), return_inverse=True, return_counts=True)
        # Common words get the low numbers, so that the numbers of a text take less space.
        order = np.argsort(-uses, kind="stable")
        words, index = words[order], np.argsort(order)[index]
        learnt = np.repeat([not held_out for _, held_out, _ in rows], lengths)
        counts = np.bincount(index[learnt], minlength=len(words))
        docs = pd.DataFrame([r[:2] for r in rows], columns=["doc_id", "held_out"])
        return pd.DataFrame(
            [((int(rows[0][2]) << 24) + number, words.tobytes(), _packed(counts), _packed(index), lengths.tobytes(), len(index), len(words), docs.to_json(orient="values"))],
            columns=_names(_CHUNK),
        )

    for batch in batches:
        for doc_id, held_out, part, text in zip(batch["doc_id"], batch["held_out"], batch["part"], batch["text"]):
            texts.append(hash_words([*words_of(text), b""]))
            rows.append((doc_id, held_out, part))
            held += len(texts[-1])
            if held >= _CHUNK_WORDS or len(rows) >= _CHUNK_DOCS:
                yield chunk()
                rows, texts, held, number = [], [], 0, number + 1
    if rows:
        yield chunk()


_CHUNK = "chunk long, words binary, counts binary, index binary, lengths binary, n_tokens long, n_words long, docs string"
_WORDS = "part int, chunk long, words binary, counts binary"
_SUMS = "part int, chunk long, sums binary, learnt long, different long"
_BIGRAMS = "part int, chunk long, contexts binary, runs binary, words binary, counts binary"
_PAIRS = "part int, chunk long, pairs binary"


def _names(schema: str) -> list[str]:
    return schema.replace(",", "").split()[::2]


def _deal_words(parts: int):
    """The words of each chunk in ranges of their hashes."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        edges = np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)
        for batch in batches:
            for chunk, words, counts in zip(batch["chunk"], batch["words"], batch["counts"]):
                words, counts = np.frombuffer(words, np.uint64), _unpacked(counts)
                order = np.argsort(words)
                words, counts = words[order], counts[order]
                cuts = [0, *np.searchsorted(words, edges), len(words)]
                yield pd.DataFrame([(i, chunk, words[a:b].tobytes(), _packed(counts[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))], columns=_names(_WORDS))
    return run


def _add_up(rows: pd.DataFrame) -> pd.DataFrame:
    """For each chunk how often its words are learnt in all chunks together."""
    words = [np.frombuffer(w, np.uint64) for w in rows["words"]]
    ends = np.cumsum([0, *map(len, words)])
    _, place = np.unique(np.concatenate(words), return_inverse=True)
    sums = np.bincount(place, np.concatenate([*map(_unpacked, rows["counts"])])).astype(np.int64)
    out = rows[["part", "chunk"]].assign(sums=[_packed(sums[place[a:b]]) for a, b in zip(ends, ends[1:])], learnt=0, different=0)
    out.iloc[0, -2:] = sums.sum(), (sums > 0).sum()
    return out


class Chunk:
    """Texts as numbers of words and of distinct bigrams, with the words' counts in the whole corpus."""

    def __init__(self, row: pd.Series, sums: pd.DataFrame, shards: int) -> None:
        self.words, index = np.frombuffer(row["words"], np.uint64), _unpacked(row["index"])
        self.index, self.lengths = index, np.frombuffer(row["lengths"], np.uint32)
        # The sums come in the order of the words' hashes.
        self.counts = np.empty(len(self.words), np.int64)
        self.counts[np.argsort(self.words)] = np.concatenate([*map(_unpacked, sums.sort_values("part")["sums"])])
        self.docs = pd.DataFrame(json.loads(row["docs"]), columns=["doc_id", "held_out"])
        self.doc = np.repeat(np.arange(len(self.lengths)), self.lengths)
        # Texts end with the end mark, so each begins after one.
        context = np.append(np.flatnonzero(self.words == END)[0], index[:-1])
        bigrams, self.place = np.unique(context * len(self.words) + index, return_inverse=True)
        self.context, self.word = np.divmod(bigrams, len(self.words))
        own = (mix(self.words) % np.uint64(shards)).astype(np.int64)
        shard = (own[self.context] + np.where(self.counts[self.context] > COMMON, own[self.word], 0)) % shards
        self.order = np.argsort(shard, kind="stable")
        self.cuts = np.searchsorted(shard[self.order], np.arange(shards + 1))


def _deal_bigrams(shards: int):
    """The distinct bigrams of a chunk by shard, with how often each is learnt in the chunk."""
    def run(rows: pd.DataFrame, sums: pd.DataFrame) -> pd.DataFrame:
        chunk = Chunk(rows.iloc[0], sums, shards)
        learnt = ~chunk.docs["held_out"].to_numpy(bool)[chunk.doc]
        counts = np.bincount(chunk.place[learnt], minlength=len(chunk.word))
        out = []
        for shard, (a, b) in enumerate(zip(chunk.cuts, chunk.cuts[1:])):
            some = chunk.order[a:b]
            contexts, runs = np.unique(chunk.context[some], return_counts=True)
            word = chunk.word[some]
            out.append((
                shard, rows["chunk"].iloc[0], chunk.words[contexts].tobytes(), _packed(runs),
                (chunk.words[word] >> np.uint64(32)).astype(np.uint32).tobytes(), _packed(counts[some]),
            ))
        return pd.DataFrame(out, columns=_names(_BIGRAMS))
    return run


def _score_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """Train the shard's trie on its bigrams and find those of each chunk in it."""
    read = lambda column, kind: np.frombuffer(b"".join(rows[column]), kind)
    runs, counts = (np.concatenate([*map(_unpacked, rows[column])]) for column in ("runs", "counts"))
    context, word = np.repeat(read("contexts", np.uint64), runs), read("words", np.uint32)

    learnt = np.flatnonzero(counts)
    learnt = learnt[np.lexsort((word[learnt], context[learnt]))]
    c, w = context[learnt], word[learnt]
    first = np.flatnonzero(np.append(True, (c[1:] != c[:-1]) | (w[1:] != w[:-1]))[:len(c)])
    sums = np.add.reduceat(counts[learnt], first) if len(first) else counts[:0]
    with tempfile.TemporaryDirectory() as folder:
        pairs = Trie(c[first], w[first], sums, folder).find(context, word)
    ends = np.cumsum([0, *(len(w) // 4 for w in rows["words"])])
    return rows[["part", "chunk"]].assign(pairs=[_packed(pairs[a:b]) for a, b in zip(ends, ends[1:])])


def _score_texts(total: int, different: int, shards: int):
    """Smooth the share of each bigram in its context, and add up the scores of each text's words."""
    def run(rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        chunk = Chunk(rows.iloc[0], found[found["sums"].notna()], shards)
        pairs = np.empty(len(chunk.word))
        pairs[chunk.order] = np.concatenate([*map(_unpacked, found[found["pairs"].notna()].sort_values("part")["pairs"])])
        general = 10 ** quantised(np.log10(np.maximum(chunk.counts, 1) / (total + 1)))
        n = chunk.counts[chunk.context]
        weight = 1 + n**SPREAD
        score = quantised(np.log10((pairs + weight * general[chunk.word]) / (n + weight)))
        add = lambda values: np.bincount(chunk.doc, values, len(chunk.docs))
        return chunk.docs.assign(
            n_tokens=chunk.lengths.astype(np.int64), n_known=add((chunk.counts > 0)[chunk.index]).astype(np.int64), train_tokens=total,
            base_score=add(np.log10(chunk.counts + 0.1)[chunk.index]) - chunk.lengths * np.log10(total + 0.1 * (different + 1)), score=add(score[chunk.place]),
        )
    return run


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """The log10 probability of each text under a model of the texts for which ``held_out`` is false.

    ``docs`` has ``doc_id`` and ``text``; null texts are empty, and an empty text has its end
    only.  ``base_score`` is the same under single words with 0.1 added to every count.
    """
    docs = docs.select("doc_id", held_out.alias("held_out"), F.spark_partition_id().alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    chunks = keep_table(docs.mapInPandas(_read, _CHUNK))
    parts, shards = (-(-(n or 0) // PART) or 1 for n in chunks.agg(F.sum("n_words"), F.sum("n_tokens")).first())
    dealt = chunks.select("chunk", "words", "counts").mapInPandas(_deal_words(parts), _WORDS)
    sums = keep_table(dealt.groupBy("part").applyInPandas(_add_up, _SUMS))
    total, different = sums.agg(F.coalesce(F.sum("learnt"), F.lit(0)), F.coalesce(F.sum("different"), F.lit(0))).first()

    by_chunk = chunks.select("chunk", "words", "index", "lengths", "docs").groupBy("chunk")
    bigrams = by_chunk.cogroup(sums.select("chunk", "part", "sums").groupBy("chunk")).applyInPandas(_deal_bigrams(shards), _BIGRAMS)
    pairs = bigrams.groupBy("part").applyInPandas(_score_shard, _PAIRS)
    found = sums.select("chunk", "part", "sums").unionByName(pairs, allowMissingColumns=True)
    return by_chunk.cogroup(found.groupBy("chunk")).applyInPandas(
        _score_texts(total, different, shards), "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents; a tenth of them is held out from training."""
    return score_texts(documents(spark, data_dir), id_remainder(10) == 0)
