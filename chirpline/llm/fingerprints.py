"""Document fingerprints: one-permutation MinHash in packed 4-bit digits.

Every five-word shingle of a text is hashed once.  The hash's high bits choose one of
256 bins and each bin keeps its smallest hash.  An empty bin copies the first full bin
in an order of its own (optimal densification), so two texts fill it alike exactly when
they agree on that bin.  Four low-order bits per bin are stored, 16 to a long, and the
likeness of two fingerprints corrects for digits that agree by chance.

All steps are built-in expressions.  Texts compare without regard to case.  A text of
fewer than five words is one shingle of its whole word sequence, so null, empty and
blank texts share one fingerprint, which resembles no other text's.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from chirpline.functions.pinning import pin
from chirpline.llm.text import documents, set_aside, words

SHINGLE_WORDS = 5
BINS = 256
DIGIT_BITS = 4
DIGITS_PER_LONG = 64 // DIGIT_BITS
PROBES = 6

_REST = (1 << 56) - 1  # the bits of a hash below its bin
_ONES = int("1" * DIGITS_PER_LONG, 16)


def _multiplier(bin_no: int) -> int:
    return (bin_no * 94 + 37) % BINS | 1


def _offset(bin_no: int) -> int:
    return (bin_no * 167 + 91) % BINS


def _rank_of(bin_no: Column, other: Column) -> Column:
    """Place of bin ``other`` in the order in which the empty bin ``bin_no`` looks for a full one."""
    multiplier = ((bin_no * 94 + 37) % BINS).bitwiseOR(1)
    return (other * multiplier + (bin_no * 167 + 91) % BINS) % BINS


def _bin_at_rank(rank: int) -> Column:
    """For each bin, the bin that has place ``rank`` in its order."""
    return F.lit([(rank - _offset(b)) * pow(_multiplier(b), -1, BINS) % BINS for b in range(BINS)])


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """``df`` with the fingerprint of column ``text`` as ``name``, an array of 16 longs.

    A column already named ``name`` is replaced.
    """
    n = SHINGLE_WORDS
    # Each stage reads the stage before several times, so each is computed once per row.
    df = set_aside(df, F.transform(words(F.lower(text)), lambda w: F.xxhash64(w)).alias("w"), without=name)
    df = pin(df, F.col("w"), "_words", "row")
    hashes = F.when(
        F.size("_words") > n,
        F.transform(F.sequence(F.lit(0), F.size("_words") - n), lambda i: F.xxhash64(*[F.get("_words", i + j) for j in range(n)])),
    ).otherwise(F.array(F.xxhash64("_words")))
    # The largest possible hash of every bin joins the others: it comes out on top of an empty bin only.
    empties = F.lit([(b << 56) | _REST for b in range(-BINS // 2, BINS // 2)])
    df = pin(df, F.sort_array(F.concat(hashes, empties)), "_sorted", "row")
    bin_of = lambda h: F.shiftright(h, 56)
    smallest = F.filter("_sorted", lambda h, i: (i == 0) | (bin_of(h) != bin_of(F.get("_sorted", i - 1))))
    digit = lambda h: F.when(h.bitwiseAND(F.lit(_REST)) != _REST, h.bitwiseAND(F.lit(2**DIGIT_BITS - 1)))
    df = pin(df, F.transform(smallest, digit), "_digits", "row")
    full = F.filter(F.transform("_digits", lambda d, b: F.when(d.isNotNull(), b * 16 + d)), lambda x: x.isNotNull())
    df = pin(df, full, "_full", "row", "_digits")
    first_full = lambda b: F.array_min(F.transform("_full", lambda x: _rank_of(b, F.shiftright(x, 4)) * 16 + x % 16)) % 16
    near = [_bin_at_rank(rank) for rank in range(PROBES)]
    filled = F.transform("_digits", lambda d, b: F.coalesce(d, *[F.get("_digits", F.get(order, b)) for order in near], first_full(b)))
    df = pin(df, filled, "_filled", "row")
    packed = F.transform(
        F.sequence(F.lit(0), F.lit(BINS // DIGITS_PER_LONG - 1)),
        lambda g: F.aggregate(
            F.slice("_filled", g * DIGITS_PER_LONG + 1, DIGITS_PER_LONG), F.lit(0).cast("long"),
            lambda acc, d: F.shiftleft(acc, DIGIT_BITS).bitwiseOR(d.cast("long")),
        ),
    )
    return pin(df, packed, "_packed", "row").select("row.*", F.col("_packed").alias(name))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles (Jaccard, 0 to 1) of two fingerprints."""
    def unequal(x: Column, y: Column) -> Column:
        z = x.bitwiseXOR(y)
        for shift in (2, 1):
            z = z.bitwiseOR(F.shiftrightunsigned(z, shift))
        return F.bit_count(z.bitwiseAND(F.lit(_ONES)))

    agree = 1 - F.aggregate(F.zip_with(a, b, unequal), F.lit(0), lambda acc, x: acc + x) / BINS
    by_chance = 2.0**-DIGIT_BITS
    return F.greatest(F.lit(0.0), (agree - by_chance) / (1 - by_chance))


def as_hex(fingerprint: Column) -> Column:
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def _block_of(key: Column, starts: list[int]) -> Column:
    """Number of the last of the sorted ``starts`` that is not above ``key``; looks at 2 sqrt(n) of them."""
    width = math.isqrt(len(starts)) + 1
    groups = [starts[i:i + width] for i in range(0, len(starts), width)]
    group = F.size(F.filter(F.lit([g[0] for g in groups]), lambda s: s <= key)) - 1
    within = F.size(F.filter(F.get(F.array(*[F.lit(g) for g in groups]), group), lambda s: s <= key)) - 1
    return group * width + within


def with_next_row(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``df`` with ``next_<column>`` of the row that follows by the long column ``key``; the first follows the last.

    Rows are dealt out in blocks of neighbouring keys.  The first row of each block is
    also sent to the block before it, so that no block needs more than its own rows.
    Null keys come last.  Rows with the same key follow each other in the order of ``columns``.
    """
    spark = df.sparkSession
    order = F.coalesce(F.col(key), F.lit(2**63 - 1))
    blocks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = df.agg(
        F.min(order), F.percentile_approx(order, [i / blocks for i in range(1, blocks)], F.lit(20 * blocks))
    ).first()
    starts = sorted({found[0] or 0, *(found[1] or [])})
    block = _block_of(order, starts)
    before = F.when(order.isin(starts) if len(starts) < 10 else F.array_contains(F.lit(starts), order), (block + len(starts) - 1) % len(starts))
    sent = set_aside(df, order.alias("key"), F.posexplode(F.array_compact(F.array(block, before))).alias("ahead", "block"))
    rows = Window.partitionBy("block").orderBy("ahead", "key", *[f"row.{c}" for c in columns])
    following = [F.lead(f"row.{c}").over(rows).alias(f"next_{c}") for c in columns]
    return sent.select("row", "ahead", *following).where("ahead = 0").select("row.*", *[f"next_{c}" for c in columns])


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and an edited version of it, and compare it with both that and the next document.

    The edited text keeps the first half of a document and replaces the rest by as many
    characters of the next document by ``doc_id``.  Null texts count as empty.
    """
    docs = documents(spark, data_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = with_next_row(with_fingerprint(docs, "text", "print"), "doc_id", ["text", "print"])
    n = F.char_length("text")
    replaced = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - replaced), F.substring("next_text", F.lit(1), replaced))
    docs = pin(docs, edited, "edited", "doc_id", n.cast("long").alias("n_chars"), "print", "next_print")
    docs = with_fingerprint(docs, "edited", "edited_print")
    return docs.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        as_hex(F.col("print")).alias("fingerprint"), as_hex(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next_print")).alias("near_next"),
    )
