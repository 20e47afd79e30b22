"""Periodic runs: stretches of words that repeat the same few words, or paragraphs, again and again.

A run is a stretch whose smallest period is ``q`` words, at least four periods and six
words long, that cannot grow to either side.  Runs are found with string synchronising
sets.  For every scale ``t`` (4, 8, 16, ...) some positions are chosen by the hashes of the
``t`` words from there on, so that equal stretches have equal choices:

* a position is chosen if its hash is the smallest of the next ``t`` positions or shares
  the smallest with the last of them; positions within a run of period ``t / 4`` or less
  are never chosen, and such runs are known from smaller scales by then;
* two neighbouring choices followed by the same ``2 t`` words propose their distance as a
  period.  Each run of period ``t`` to ``2 t`` holds such a pair.

Periods below 4 are found by comparing each word with the next ones.  All texts of a batch
are searched at once, and each scale looks only at texts that are long enough for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from chirpline.llm.text import hash_words, mix, set_aside

TIMES = 4  # periods in the shortest run
SHORTEST = 6  # words in the shortest run
#: Words searched at once, at most, unless one text is longer.
BATCH_WORDS = 500_000

_NONE = np.uint64(2**64 - 1)


def _stretches(true: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every longest stretch of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], true.view(np.int8), [0]])))
    return edges[::2], edges[1::2]


def _smallest_of_next(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours, from the minima of blocks up to and from each place."""
    padded = np.concatenate([x, np.full(-len(x) % width, _NONE)]).reshape(-1, width)
    so_far = np.minimum.accumulate(padded, axis=1).ravel()
    to_come = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(to_come[:len(x) - width + 1], so_far[width - 1:len(x)])


def _grow(h: np.ndarray, at: np.ndarray, period: np.ndarray, step: int, block: int) -> np.ndarray:
    """Move each place on by ``step`` as long as the word there equals the one a period later."""
    at, moving = at.copy(), np.arange(len(at))
    while len(moving):
        i = at[moving, None] + np.arange(block) * step
        equal = h.take(i, mode="clip") == h.take(i + period[moving, None], mode="clip")
        length = np.where(equal.all(axis=1), block, equal.argmin(axis=1))
        at[moving] += step * length
        moving = moving[length == block]
    return at


def find_runs(texts: list[np.ndarray]) -> np.ndarray:
    """Rows (number of the text, start, length, period) of all runs in ``texts``, arrays of 64-bit word hashes."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    sizes = np.array([len(texts[i]) for i in order], np.int64)
    # Before, between and after the texts stand numbers that occur once, so no run leaves its text.
    marks = mix(np.arange(1, len(texts) + 2, dtype=np.uint64) << np.uint64(32))
    h = np.concatenate([marks[:1], *(x for i, t in enumerate(order) for x in (texts[t], marks[i + 1:i + 2]))])
    starts = np.cumsum(np.append(1, sizes + 1))

    found = np.empty((3, 0), np.int64)  # start, end and period
    for q in range(1, 4):
        begin, end = _stretches(h[q:] == h[:-q])
        end = end + q
        keep = end - begin >= TIMES * q
        begin, end = begin[keep], end[keep]
        if q > 1:  # words that are all equal have period 1
            keep = (h[begin] != h[begin + 1]) | (h[begin] != h[begin + q - 1])
            begin, end = begin[keep], end[keep]
        found = np.append(found, [begin, end, np.full(len(begin), q)], axis=1)

    scale, ids = 1, h
    while True:
        n = starts[np.searchsorted(-sizes, -TIMES * max(scale, 2) * 2, side="right")]
        if n == 1:
            break
        # From here on, ids[i] stands for the 2 * scale words from i on.
        ids = mix(ids[:n - 2 * scale + 1] * np.uint64(0x9E3779B97F4A7C15) + ids[scale:n - scale + 1])
        scale *= 2
        if scale < 4:
            continue
        key = ids.copy()
        begin, end, _ = found[:, (found[2] <= scale // 4) & (found[1] - found[0] >= scale) & (found[1] <= n)]
        if len(begin):
            inside = np.zeros(len(key) + 1, np.int64)
            np.add.at(inside, begin, 1)
            np.add.at(inside, end - scale + 1, -1)
            key[np.cumsum(inside[:-1]) > 0] = _NONE
        least = _smallest_of_next(key, scale + 1)
        chosen = np.flatnonzero(((least == key[:-scale]) | (least == key[scale:])) & (least != _NONE))
        context = mix(ids[chosen] * np.uint64(0x9E3779B97F4A7C15) + ids[chosen + scale])
        by_context = np.argsort(context, kind="stable")
        at, context = chosen[by_context], context[by_context]
        distance = np.diff(at)
        pair = np.flatnonzero((context[1:] == context[:-1]) & (distance >= scale) & (distance < 2 * scale))
        at, distance = at[pair], distance[pair]
        by_period = np.lexsort((at, distance))
        at, distance = at[by_period], distance[by_period]
        # Pairs of one run overlap; its first and last pair leave little to grow.
        first = np.append(True, (np.diff(distance) != 0) | (np.diff(at) > 2 * scale))[:len(at)]
        period, last = distance[first], np.append(first[1:], True)[:len(at)]
        begin = _grow(h, at[first] - 1, period, -1, scale) + 1
        end = _grow(h, at[last] + 2 * scale, period, 1, scale) + period
        keep = end - begin >= TIMES * period
        found = np.append(found, [begin[keep], end[keep], period[keep]], axis=1)

    begin, end, period = np.unique(found[:, found[1] - found[0] >= SHORTEST], axis=1)
    place = np.searchsorted(starts, begin, side="right") - 1
    return np.stack([np.array(order, np.int64)[place], begin - starts[place], end - begin, period], axis=1)


def _search(texts: list[bytes | None]) -> Iterator[tuple[list[dict], bytes]]:
    """Runs and collapsed text of each text."""
    words = [(text or b"").split() for text in texts]
    runs: list[list[dict]] = [[] for _ in words]
    for number, start, length, period in sorted(find_runs([hash_words(w) for w in words]).tolist()):
        runs[number].append({"start": start, "length": length, "period": period})
    for found, own in zip(runs, words):
        if found:
            keep = np.ones(len(own), bool)
            for run in found:
                keep[run["start"] + run["period"]:run["start"] + run["length"]] = False
            own = [own[i] for i in np.flatnonzero(keep)]
        yield found, b" ".join(own)


_RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


@F.arrow_udf(T.StructType([T.StructField("runs", T.ArrayType(_RUN)), T.StructField("collapsed", T.StringType())]))
def _runs_and_rest(texts: pa.Array) -> pa.Array:
    texts = texts.cast(pa.binary()).to_pylist()
    runs, rest, begin, size = [], [], 0, 0
    for end, text in enumerate(texts, 1):
        size += len(text or b"") // 6
        if size >= BATCH_WORDS or end == len(texts):
            for found, collapsed in _search(texts[begin:end]):
                runs.append(found)
                rest.append(collapsed)
            begin, size = end, 0
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
    return pa.StructArray.from_arrays(
        [pa.array(runs, pa.list_(run)), pa.array(rest, pa.binary()).cast(pa.string(), safe=False)], ["runs", "collapsed"]
    )


def with_runs(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with ``runs`` (start, length and period in words) of column ``text`` and the text without repeats.

    Runs are sorted by start, then period, and may overlap.  ``collapsed`` leaves out the
    words that a run repeats after its first period, and joins the others by blanks.  Null
    and blank texts have no runs and an empty ``collapsed``.  Columns of these two names are
    replaced.  Words are compared exactly, upper and lower case apart.
    """
    kept = df.select(*[c for c in df.columns if c not in ("runs", "collapsed")], F.col(text).alias("_searched"))
    return set_aside(kept, _runs_and_rest(F.col("_searched")).alias("found"), without="_searched").select("row.*", "found.*")


def document_runs(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the run of most periods, and digests of all runs and of the collapsed text.

    Of runs with equally many periods the first counts, then the one of the shortest period.
    """
    more = lambda best, r: best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"])
    best = F.reduce("runs", F.lit(None).cast(_RUN), lambda best, r: F.when(more(best, r), r).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    return with_runs(docs.select("doc_id", "text")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select("doc_id", "n_runs", "best.*", F.expr("best.length * 1000 div best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
