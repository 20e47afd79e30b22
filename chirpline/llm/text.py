"""Words and tables, as the operators of this subpackage read them.

A word is a run of characters other than the ASCII blank and the control characters
from tab to carriage return; other Unicode spaces belong to words.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from chirpline.sources.tables import read_table

BLANK_RUN = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def words(text: Column) -> Column:
    """The words of ``text`` in order; null and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANK_RUN), "")


def count_words(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def set_aside(df: DataFrame, *columns: Column, without: str = "") -> DataFrame:
    """``df``'s rows as one struct column ``row`` beside ``columns``.

    Steps that add working columns cannot clash with names in ``df`` this way;
    ``select("row.*", ...)`` brings the rows back.  A column named ``without`` is left
    out, to make room for a result of that name.
    """
    kept = [F.col(f"`{c}`") for c in df.columns if c != without]
    return df.select((F.struct(*kept) if kept else F.struct(F.lit(None).alias("_"))).alias("row"), *columns)


def words_of(text: str | None) -> list[bytes]:
    """Words of one text as UTF-8 with A-Z in lower case, for code that runs in Python tasks."""
    # bytes.lower() and bytes.split() know ASCII only, which is the rule above.
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one, so that sums and products of hashes stay uniform."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_words(found: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every task."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The distinct ``size``-word shingles of a text as sorted 64-bit hashes.

    A shorter text is one shingle of all its words; a text without words has none.
    """
    h = hash_words(words_of(text))
    width = min(size, len(h))
    if not width:
        return h
    # A word counts by its place: word hashes are random, so their sums under odd factors are too.
    rolled = h[:len(h) - width + 1].copy()
    for i in range(1, width):
        rolled *= np.uint64(0x9E3779B97F4A7C15)
        rolled += h[i:len(h) - width + 1 + i]
    rolled = mix(rolled)
    rolled.sort()
    return rolled[np.append(True, rolled[1:] != rolled[:-1])]
