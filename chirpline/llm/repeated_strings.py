"""Removing long strings that occur more than once in a corpus.

A byte goes if a string of 400 bytes over it also starts anywhere else.  To know which
strings do, suffixes are sorted by their first 400 bytes, one bucket at a time, as in the
blockwise construction of suffix arrays with a difference cover:

* A difference cover is a set of remainders such that any two positions, moved on by the
  same few bytes, both fall on it.  So two equal strings hold a pair of equal, slightly
  shorter strings at positions of the cover.  Those positions, a twelfth of all, are ranked
  first: which of their strings occur again?
* Only a suffix with such a string near its start can tie with another for 400 bytes.  Most
  suffixes are done with here, and the others are dealt to buckets by the hash of their
  first 400 bytes, which stands for these bytes in the order.

Texts stay where they are: they are packed into chunks once, each chunk sends sorted hashes
to the buckets, and a bucket answers with one bit for each.  Memory is bounded by the size of
a chunk or bucket; the longest single text may exceed it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from chirpline.llm.text import documents, mix
from chirpline.session import keep_table

LENGTH = 400
#: Bytes of text in a chunk, and bytes of the corpus for each bucket of suffixes.
CHUNK_BYTES = 8 << 20
BUCKET_BYTES = 16 << 20

_SLICE = 1 << 16
_BASE = 0x9E3779B97F4A7C15


def difference_cover(most: int) -> tuple[int, list[int]]:
    """A modulus of at most ``most`` and remainders that have every difference, after Colbourn and Ling."""
    r = -1
    while 24 * (r + 1) ** 2 + 36 * (r + 1) + 13 <= most:
        r += 1
    if r < 0:
        return 1, [0]
    gaps = [1] * r + [r + 1] + [2 * r + 1] * r + [4 * r + 3] * (2 * r + 1) + [2 * r + 2] * (r + 1) + [1] * r
    return 24 * r * r + 36 * r + 13, np.cumsum([0, *gaps]).tolist()


@lru_cache(maxsize=2)
def _factors(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number for each byte, and the powers of the hash's base with their inverses."""
    numbers = mix(np.arange(1, 257, dtype=np.uint64) << np.uint64(20))
    powers = lambda base: np.cumprod(np.full(size, base, np.uint64))
    return numbers, powers(_BASE), powers(pow(_BASE, -1, 2**64))


def _hashes_at(data: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from each of the sorted positions ``at``."""
    numbers, powers, inverses = _factors(_SLICE + length)
    found = np.empty(len(at), np.uint64)
    cuts = np.searchsorted(at, np.arange(0, len(data) + _SLICE, _SLICE))
    for i in np.flatnonzero(np.diff(cuts)):
        begin, places = i * _SLICE, at[cuts[i]:cuts[i + 1]] - i * _SLICE
        part = numbers[data[begin:begin + _SLICE + length]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * powers[:len(part)], out=sums[1:])
        found[cuts[i]:cuts[i + 1]] = (sums[places + length] - sums[places]) * inverses[places]
    return mix(found)


def _ranges(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All whole numbers of the ranges, one range after the other."""
    sizes = end - begin
    return np.repeat(begin - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _united(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges whose starts and ends both rise, with those that meet made one."""
    new = np.append(True, begin[1:] > end[:-1])[:len(begin)]
    return begin[new], end[np.append(new[1:], True)[:len(end)]]


class _Chunk:
    """The texts of one chunk as one array of bytes, with the hashes that it exchanges with the buckets."""

    def __init__(self, packed: bytes, text: str, length: int):
        self.rows = pa.ipc.open_stream(packed).read_all()
        texts = [t or b"" for t in self.rows.column(text).cast(pa.binary()).to_pylist()]
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.edges = np.cumsum([0, *map(len, texts)])
        self.length = length

    def cover_hashes(self) -> np.ndarray:
        """Hashes of the strings at positions of the difference cover, in order of position."""
        self.modulus, cover = difference_cover(self.length // 2)
        shorter = self.length - self.modulus + 1
        at = (np.arange(0, len(self.data), self.modulus)[:, None] + np.array(cover)).ravel()
        at = at[at < len(self.data)]
        self.end = self.edges[np.searchsorted(self.edges, at, side="right")]
        fits = at + shorter <= self.end
        self.at, self.end = at[fits], self.end[fits]
        return _hashes_at(self.data, self.at, shorter)

    def suffix_hashes(self, again: np.ndarray) -> np.ndarray:
        """Hashes of the suffixes that may tie with others, given which strings of the cover occur again."""
        at, end = self.at[again], self.end[again]
        start = self.edges[np.searchsorted(self.edges, at, side="right") - 1]
        begin, end = np.maximum(at - self.modulus + 1, start), np.minimum(at, end - self.length) + 1
        fits = begin < end
        self.suffixes = _ranges(*_united(begin[fits], end[fits]))
        return _hashes_at(self.data, self.suffixes, self.length)

    def removed(self, again: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of the byte ranges to remove, given which suffixes occur again; none crosses a text's end."""
        at = self.suffixes[again]
        text = np.searchsorted(self.edges, at, side="right")
        new = np.append(True, (at[1:] > at[:-1] + self.length) | (text[1:] != text[:-1]))[:len(at)]
        return at[new], at[np.append(new[1:], True)[:len(at)]] + self.length


def _pack(text: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        sizes = [len(t or b"") for t in batch.column(text).cast(pa.binary()).to_pylist()]
        begin = size = 0
        for end, more in enumerate(sizes, 1):
            size += more
            if size >= CHUNK_BYTES or end == len(sizes):
                sink = pa.BufferOutputStream()
                part = pa.Table.from_batches([batch.slice(begin, end - begin)])
                with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                    stream.write_table(part)
                yield pa.record_batch({"chunk": [number], "packed": [sink.getvalue().to_pybytes()]})
                number, begin, size = number + 1, end, 0


def _send(chunk: int, hashes: np.ndarray, bits: int) -> pa.RecordBatch:
    """The distinct hashes of a chunk in order, a row per bucket; the bucket is given by a hash's first bits."""
    hashes = np.unique(hashes)
    cuts = np.searchsorted(hashes, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)) if bits else []
    parts = [(i, part) for i, part in enumerate(np.split(hashes, cuts)) if len(part)]
    # Differences have leading zeros; with equal places of all numbers side by side, they compress to nothing.
    blobs = [np.diff(part, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes() for _, part in parts]
    return pa.record_batch({"bucket": pa.array([i for i, _ in parts], pa.int64()), "chunk": pa.array([chunk] * len(parts), pa.int64()), "hashes": pa.array(blobs, pa.binary())})


def _sort_bucket(rows: pa.Table) -> pa.Table:
    """Sort the hashes of one bucket; for each chunk, one bit per hash tells whether another chunk has it too."""
    parts = [np.cumsum(np.frombuffer(b.as_buffer(), np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel(), dtype=np.uint64) for b in rows.column("hashes")]
    ordered = np.sort(np.concatenate(parts))
    shared = ordered[1:][ordered[1:] == ordered[:-1]]
    bits = []
    for part in parts:
        place = np.searchsorted(shared, part)
        bits.append(zlib.compress(np.packbits(np.append(shared, np.uint64(0))[place] == part if len(shared) else np.zeros(len(part), bool)), 1))
    return pa.table({"bucket": rows.column("bucket"), "chunk": rows.column("chunk"), "bits": pa.array(bits, pa.binary())})


def _occur_again(hashes: np.ndarray, bits: int, answers: list[dict] | None) -> np.ndarray:
    """Which hashes occur again, in this chunk or, by the buckets' answers, in another."""
    distinct, place, count = np.unique(hashes, return_inverse=True, return_counts=True)
    again = count > 1
    sizes = np.bincount((distinct >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(distinct), np.int64), minlength=1 << bits)
    ends = np.cumsum(sizes)
    for answer in answers or []:
        i = answer["bucket"]
        again[ends[i] - sizes[i]:ends[i]] |= np.unpackbits(np.frombuffer(zlib.decompress(answer["bits"]), np.uint8), count=sizes[i]).view(bool)
    return again[place]


def _answers(sent: DataFrame, name: str) -> DataFrame:
    """What the buckets answer, a row per chunk."""
    answered = sent.groupBy("bucket").applyInArrow(_sort_bucket, "bucket long, chunk long, bits binary")
    return keep_table(answered.groupBy("chunk").agg(F.collect_list(F.struct("bucket", "bits")).alias(name)))


def without_repeats(df: DataFrame, text: str = "text", length: int = LENGTH) -> DataFrame:
    """``df`` with ``removed``, the byte ranges of ``text`` that repeated strings cover, and ``rest``, the other bytes.

    Repeats are counted over all texts as UTF-8, each row for itself, and never cross a
    text's end; every copy goes, the first one too.  A range may cut a character in two, so
    ``rest`` is binary.  Null and short texts lose nothing.  Columns of these two names are
    replaced.  Strings count as equal if their 64-bit hashes are.
    """
    df = df.drop("removed", "rest")
    size = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    bits = max(0, size // BUCKET_BYTES).bit_length()
    chunks = keep_table(df.mapInArrow(partial(_pack, text), "chunk long, packed binary"))

    def send_cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            yield _send(row["chunk"], _Chunk(row["packed"], text, length).cover_hashes(), bits)

    def send_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            chunk = _Chunk(row["packed"], text, length)
            yield _send(row["chunk"], chunk.suffix_hashes(_occur_again(chunk.cover_hashes(), bits, row["cover"])), bits)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            chunk = _Chunk(row["packed"], text, length)
            suffixes = chunk.suffix_hashes(_occur_again(chunk.cover_hashes(), bits, row["cover"]))
            begin, end = chunk.removed(_occur_again(suffixes, bits, row["suffixes"]))
            first = np.searchsorted(begin, chunk.edges)
            spans, rest = [], []
            for i, start in enumerate(chunk.edges[:-1]):
                own = slice(first[i], first[i + 1])
                spans.append([{"start": a - start, "length": b - a} for a, b in zip(begin[own], end[own])])
                kept = zip([start, *end[own]], [*begin[own], chunk.edges[i + 1]])
                rest.append(b"".join(chunk.data[a:b].tobytes() for a, b in kept))
            span = pa.struct([("start", pa.int64()), ("length", pa.int64())])
            found = chunk.rows.append_column("removed", pa.array(spans, pa.list_(span))).append_column("rest", pa.array(rest, pa.binary()))
            yield from found.combine_chunks().to_batches()

    cover = _answers(chunks.mapInArrow(send_cover, "bucket long, chunk long, hashes binary"), "cover")
    chunks = chunks.join(cover, "chunk", "left")
    suffixes = _answers(chunks.mapInArrow(send_suffixes, "bucket long, chunk long, hashes binary"), "suffixes")
    spans = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("length", T.LongType())]))
    return chunks.join(suffixes, "chunk", "left").mapInArrow(cut, T.StructType([*df.schema.fields, T.StructField("removed", spans), T.StructField("rest", T.BinaryType())]))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how much of it repeated strings of 400 bytes cover, and a digest of what is left."""
    return without_repeats(documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.reduce("removed", F.lit(0).cast("long"), lambda total, span: total + span["length"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("rest", 256).alias("kept_sha256"),
    )
