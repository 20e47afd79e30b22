"""Mixing sources to target weights by thresholds on a hash.

Every document has a place, a hash of its id, and a source takes its documents below a
threshold place.  Word counts are summed by source and range of places, the range in
which the source's budget runs out is found from the running total, and only that range
is divided further, so no documents are sorted and each pass shuffles one small
histogram.  What a threshold leaves of the budget, because the next document is too
large for it, goes to smaller documents in the same way, until no document fits any more.

A source whose target exceeds its size is repeated: whole copies of everything first,
the rest by threshold.  All steps are built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from chirpline.llm.text import count_words, documents, set_aside
from chirpline.session import keep_table

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
LEVEL_BITS = 12
LEVELS = 3


def source_targets(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per ``source`` its size and target, in words, from documents' ``source`` and ``size``.

    Sources in order, null last, have the ``weights`` in turn and share the total size by
    them.  A target stops at ``max_repeats`` times the source's size, and the others
    share the excess by weight.  One row per source passes through one task.
    """
    everything = Window.partitionBy()
    ranked = (
        docs.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("n", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
        .withColumn("weight", F.get(F.lit(list(weights)), F.col("n") % len(weights)))
        .withColumn("most", F.col("source_size") * max_repeats)
        .withColumn("total", F.sum("source_size").over(everything))
    )
    # Uncapped sources all get the same words per weight.  Sources reach their cap in the order of cap per weight.
    by_cap = Window.orderBy(F.col("most") / F.col("weight"), "n")
    left = F.col("total") - F.coalesce(F.sum("most").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weight_left = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    ranked = ranked.withColumn("level", left / weight_left)
    capped = F.col("level") * F.col("weight") >= F.col("most")
    shared = F.min(F.when(~capped, F.struct(F.col("most") / F.col("weight"), "n", "level"))).over(everything)["level"]
    return ranked.select(
        "source", "source_size", F.when(capped, F.col("most")).otherwise(shared * F.col("weight")).cast("double").alias("target")
    )


def _thresholds(docs: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source the largest ``threshold`` whose documents below it fit the ``budget``, and the budget ``left``."""
    open_ = budgets.select("source", F.col("budget").alias("left"), F.lit(0).cast("long").alias("range"))
    for level in range(LEVELS):
        shift = LEVEL_BITS * (LEVELS - 1 - level)
        here = F.shiftright("place", shift)
        inside = docs.alias("d").join(
            open_.alias("o"), F.col("d.source").eqNullSafe(F.col("o.source")) & (F.shiftright("place", shift + LEVEL_BITS) == F.col("range"))
        )
        sums = inside.groupBy("d.source", here.alias("at")).agg(F.sum("size").alias("size"), F.first("left").alias("left"))
        so_far = F.coalesce(F.sum("size").over(Window.partitionBy("source").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        fits = sums.select("source", "at", "size", "left", so_far.alias("before")).where(F.col("before") <= F.col("left"))
        # The last range that begins within the budget is the one in which it runs out.
        last = fits.groupBy("source").agg(F.max(F.struct("at", "before", "size", "left")).alias("x"))
        open_ = last.select("source", (F.col("x.left") - F.col("x.before")).alias("left"), F.col("x.at").alias("range"), F.col("x.size").alias("words"))
    whole = F.col("words") <= F.col("left")
    return open_.select(
        "source", (F.col("range") + whole.cast("int")).alias("threshold"), (F.col("left") - F.when(whole, F.col("words")).otherwise(0)).alias("left")
    )


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 17) -> DataFrame:
    """``docs`` with how often the mix takes each row: ``copies``, 0 to ``max_repeats``.

    ``docs`` has ``doc_id``, ``source`` and ``size`` in words, and may have more columns.
    ``source_size`` and ``target`` of its source are added as well; columns of these names are
    replaced.  Rows with equal ids share their place, so they are taken together.  Null
    sources are one source, and a null size is 0.  No source exceeds its target, and none
    has a document left, not taken beyond its whole copies, that would still fit.
    """
    size = F.coalesce("size", F.lit(0)).cast("long").alias("size")
    place = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 64 - LEVEL_BITS * LEVELS).alias("place")
    sizes = keep_table(docs.select("source", size, place))
    targets = source_targets(sizes, weights, max_repeats)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = keep_table(targets.withColumn("whole", whole).withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size")))
    same_source = F.col("a.source").eqNullSafe(F.col("b.source"))
    open_, budgets, found = sizes, targets, targets
    taken, passes = F.lit(False), 0
    while not passes or not open_.isEmpty():
        cut = keep_table(_thresholds(open_, budgets))
        found = keep_table(found.alias("a").join(cut.alias("b"), same_source, "left").select(
            "a.*", F.col("b.threshold").alias(f"below_{passes}"), F.col("b.left").alias(f"left_{passes}")
        ))
        within = F.col("place") < F.col(f"below_{passes}")
        if passes:
            before = passes - 1
            within = within & (F.col("place") > F.col(f"below_{before}")) & (F.col("size") <= F.col(f"left_{before}"))
        taken = taken | F.coalesce(within, F.lit(False))
        # Documents at the threshold itself are too large for what is left; smaller ones beyond it may fit.
        open_ = keep_table(open_.alias("a").join(cut.alias("b"), same_source).where(
            (F.col("place") > F.col("threshold")) & (F.col("size") > 0) & (F.col("size") <= F.col("left"))
        ).select("a.*"))
        budgets = cut.withColumnRenamed("left", "budget")
        passes += 1
    added = ["source_size", "target", "copies"]
    rows = set_aside(docs.drop(*added), F.col("source"), size, place)
    copies = (F.col("whole") + taken.cast("int")).cast("int").alias("copies")
    return rows.alias("a").join(found.alias("b"), same_source).select("row.*", "source_size", "target", copies)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words a mix of all sources takes from each document."""
    docs = documents(spark, data_dir).select("doc_id", "source", count_words(F.col("text")).alias("size"))
    return mix(docs).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
