"""Prepares a table of documents for training: clean, filter, deduplicate, mix and pack.

``STAGES`` names the steps in order.  Each is a function of (spark, docs, data_dir); its
result is written as Parquet and read again as the next one's ``docs``.  All but the last
return the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from chirpline.llm.jaccard_join import similar_groups
from chirpline.llm.line_rules import with_line_rules
from chirpline.llm.mixing import mix
from chirpline.llm.packing import pack
from chirpline.llm.quality_classifier import fit_quality, with_score
from chirpline.llm.text import count_words, documents, set_aside
from chirpline.session import keep_table
from chirpline.sources.tables import read_table


def clean_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines of noise, menus and boilerplate, and documents that consist mostly of them or repeat themselves."""
    judged = with_line_rules(set_aside(docs, F.col("text"))).where("rules.kept")
    changed = {"text": F.col("rules.cleaned"), "n_chars": F.char_length("rules.cleaned").cast(docs.schema["n_chars"].dataType)}
    return judged.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that the quality classifier rejects; it learns from all labelled documents, not only from those left."""
    model = fit_quality(documents(spark, data_dir), read_table(spark, data_dir, "labels"), F.lit(True))
    return with_score(set_aside(docs, F.col("text")), model).where("score >= 0.5").select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and one row of it if it is repeated.

    Documents without an id are told apart by their text, and come after those with one.
    """
    key = F.coalesce("doc_id", F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62))
    copies = similar_groups(docs.select(key.alias("doc_id"), "text")).where("component_id <> doc_id").select(F.col("doc_id").alias("key")).distinct()
    return set_aside(docs, key.alias("key")).join(copies, "key", "left_anti").select("row.*").dropDuplicates(["doc_id", "text"])


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out or repeat documents so that the sources have their target weights."""
    rows = set_aside(docs, F.col("doc_id"), F.col("source"), count_words(F.col("text")).alias("size"))
    return mix(rows).where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document, as token ids, in sequences of 4096."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("clean lines", clean_lines),
    ("keep good documents", keep_good),
    ("keep one of each group", keep_one_of_each_group),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; returns where each piece of text lies in the sequences."""
    docs = documents(spark, data_dir)
    for _, stage in STAGES:
        docs = keep_table(stage(spark, docs, data_dir))
    return docs
