"""Quality rules: clean a text line by line, then judge what is left.

Every line meets three rules.  The punctuation rule finds lines in which runs of marks
("!!", "***") follow more than one word in five, the navigation rule lines that
separators cut into items of three words or fewer, and the boilerplate rule short lines
with legal, cookie and sign-up phrases.  Lines that fail are removed.  A document is rejected if it
loses more than 40% of its characters to them, has fewer than 10 words, or repeats
itself: more than 20% of its words lie in five-word windows found twice or more.

All steps are built-in expressions over one row; nothing is shuffled.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from chirpline.functions.pinning import pin
from chirpline.llm.text import BLANK_RUN, WORD, documents, set_aside, words

WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED = 0.20
MAX_LOST = 0.40
#: A longer line is text that mentions a phrase of boilerplate, not boilerplate itself.
BOILERPLATE_WORDS = 20

MARK_RUN = r"[!?*#$%&|<>=~^_+]{2,}"
SEPARATOR = r"[|»›•·]"
SYMBOL = r"[#*$%&|<>]"
# Phrases of page furniture rather than of the text itself.
BOILERPLATE = [
    "all rights reserved", "cookie policy", "uses cookies", "accept cookies", "privacy policy", "terms of use",
    "terms of service", "enable javascript", "subscribe to our newsletter", "sign up for", "log in to",
    "click here", "share this article", "lorem ipsum",
]


def _matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def has_boilerplate(text: Column) -> Column:
    """Whether one of the phrases is in ``text``, in any case."""
    return reduce(or_, [F.contains(F.lower(text), F.lit(phrase)) for phrase in BOILERPLATE])


def line_passes(line: Column, suspect: Column) -> Column:
    """Whether a line passes the three rules; lines without a word do.

    Phrases are looked for only if ``suspect`` says that the whole text has one.
    """
    n = _matches(line, WORD)
    noisy = _matches(line, MARK_RUN) * 5 > n
    menu = _matches(line, SEPARATOR) * 4 > n
    furniture = suspect & (n <= BOILERPLATE_WORDS) & has_boilerplate(line)
    return (n == 0) | ~(noisy | menu | furniture)


def with_line_rules(df: DataFrame, text: str = "text", name: str = "rules") -> DataFrame:
    """``df`` with a struct ``name`` of what the rules measure and decide for each row's ``text``.

    Its fields are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``kept`` and ``cleaned``, the text without the
    lines that failed.  A null text counts as empty and is rejected.  A column already
    named ``name`` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    df = set_aside(df, whole.alias("text"), F.transform(words(whole), lambda w: F.xxhash64(w)).alias("w"), without=name)
    df = pin(df, F.col("w"), "words", "row", "text")
    windows = F.when(
        F.size("words") >= WINDOW,
        F.transform(F.sequence(F.lit(0), F.size("words") - WINDOW), lambda i: F.xxhash64(*[F.get("words", i + j) for j in range(WINDOW)])),
    ).otherwise(F.array().cast("array<bigint>"))
    df = pin(df, windows, "windows", "row", "text", F.size("words").cast("long").alias("n_words"))
    df = pin(df, F.sort_array("windows"), "ordered", "row", "text", "n_words", "windows")
    # Most texts repeat no window at all, and only the others need to know where.
    repeats = F.size(F.array_distinct("ordered")) < F.size("ordered")
    placed = F.when(repeats, F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    df = pin(df, placed, "placed", "row", "text", "n_words")
    hash_at = lambda i: F.get("placed", i)["h"]
    starts = F.array_sort(F.transform(
        F.filter("placed", lambda x, i: F.coalesce(hash_at(i + 1) == x["h"], F.lit(False)) | ((i > 0) & F.coalesce(hash_at(i - 1) == x["h"], F.lit(False)))),
        lambda x: x["i"],
    ))
    df = pin(df, starts, "starts", "row", "text", "n_words")
    covered = F.aggregate(
        F.transform("starts", lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get("starts", i + 1) - s, F.lit(WINDOW)))),
        F.lit(0).cast("long"), lambda acc, x: acc + x,
    )
    df = pin(
        df, F.split("text", "\n"), "lines", "row", "text", "n_words", F.coalesce(covered, F.lit(0)).alias("n_repeat_words"),
        has_boilerplate(F.col("text")).alias("suspect"),
    )
    df = pin(df, F.array_join(F.filter("lines", lambda line: line_passes(line, F.col("suspect"))), "\n"), "cleaned", "row", "text", "n_words", "n_repeat_words", "lines")
    full = F.filter("lines", lambda line: line.rlike(WORD))
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * round(100 * MAX_REPEATED))
    lost = F.char_length("text") - F.char_length("cleaned")
    return df.select("row.*", F.struct(
        "n_words",
        F.char_length(F.regexp_replace("text", BLANK_RUN, "")).cast("long").alias("word_chars"),
        _matches(F.col("text"), SYMBOL).cast("long").alias("n_symbols"),
        (F.size(full) - F.size(F.array_distinct(full))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (lost <= F.char_length("text") * MAX_LOST)).alias("kept"),
        "cleaned",
    ).alias(name))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the quality rules measure in every document, and whether they keep it."""
    judged = with_line_rules(documents(spark, data_dir).select("doc_id", "text"))
    return judged.select("doc_id", "rules.*").drop("cleaned")
