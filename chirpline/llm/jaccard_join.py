"""N-gram Jaccard join: groups of documents that share most of their word n-grams.

Documents and n-grams form a sparse incidence matrix, and the product with its
transpose holds the overlap of every pair.  The product is computed block by block, for
pairs that can still reach the threshold:

1. Documents with equal n-gram sets are one row of the matrix.
2. N-grams get a common order, frequent ones last.  A pair above the threshold shares an
   n-gram among the first few of both rows (n minus the overlap it needs, plus one), so
   only this block of columns is shuffled, and only columns with two rows or more stay.
3. Each row is first multiplied with a few leading rows of its columns, for some rounds.
   That joins most large groups of near copies at a linear cost.
4. What is left are pairs of rows in different groups.  Their overlaps within the block
   are added up, pairs that cannot reach the threshold any more are discarded, and the
   product is completed for the others.

Every row also has a sketch: for each class of n-grams, whether their number is odd.  Two
rows differ in at least as many n-grams as their sketches in bits, so most pairs below the
threshold are discarded where they meet, before they are shuffled or their texts are read.

No pair above the threshold is lost: which n-grams count as frequent and what the rounds
find affects speed only.  Pairs within a group that is already joined are not listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from chirpline.llm.text import documents, shingle_set
from chirpline.operators.graph import connected_components
from chirpline.session import keep_table

#: N-grams that are put last in the common order; their list is sent to every task.
FREQUENT = 100_000
#: Leading rows of a column in each round.  In large groups of which few pairs link, a row needs many tries.
LEADERS = (4, 32)
#: Ids of this many documents at most are sent to every task; more are joined by a shuffle.
MOST_BROADCAST = 2_000_000
_CHUNK = 2_000_000
#: Columns of a row's sketch, with 64 bits each.
SKETCH = [f"bits_{i}" for i in range(8)]


def _needed(n: np.ndarray | int, percent: int) -> np.ndarray | int:
    """The least overlap of a row of ``n`` n-grams with any partner."""
    return -(-n * percent // 100)


def _sketch(ngrams: np.ndarray) -> np.ndarray:
    """For each class of n-grams, one bit that tells whether ``ngrams`` has an odd number of them."""
    bits = 64 * len(SKETCH)
    odd = np.bincount((ngrams % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _signatures(size: int):
    """Per document its set's size, hash and sketch, and for each chunk of documents the n-grams that stand out."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, held = {}, 0

        def frequent() -> pd.DataFrame:
            ngram, count = np.unique(np.concatenate(list(seen.values())), return_counts=True)
            often = count > 1
            return pd.DataFrame({"doc_id": None, "n": count[often], "id": ngram[often].view(np.int64), "is_doc": False, **dict.fromkeys(SKETCH, 0)})

        for batch in batches:
            sets = [shingle_set(t, size) for t in batch["text"]]
            ids = np.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets], np.uint64).view(np.int64)
            sketches = np.array([_sketch(s) for s in sets], np.int64).reshape(-1, len(SKETCH))
            signed = pd.DataFrame({"doc_id": batch["doc_id"], "n": [len(s) for s in sets], "id": ids, "is_doc": True})
            yield signed.assign(**dict(zip(SKETCH, sketches.T)))
            for key, row in zip(ids, sets):
                if key not in seen:
                    seen[key] = row
                    held += len(row)
            if held > _CHUNK:
                yield frequent()
                seen, held = {}, 0
        if held:
            yield frequent()
    return run


def _first_columns(size: int, percent: int, frequent: np.ndarray):
    """Per document the n-grams of its row that a partner must share one of."""
    place = np.argsort(frequent)
    ordered = frequent[place]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ngrams, nodes, sizes = [], [], []
            for text in batch["text"]:
                s = shingle_set(text, size)
                if len(s):
                    last = np.zeros(len(s), np.int64)
                    if len(ordered):
                        at = np.minimum(np.searchsorted(ordered, s), len(ordered) - 1)
                        last = np.where(ordered[at] == s, len(ordered) - place[at], 0)
                    first = s[np.lexsort((s, last))[:len(s) - _needed(len(s), percent) + 1]]
                    node = np.uint64(xxhash.xxh3_64_intdigest(s.tobytes())).astype(np.int64)
                    ngrams.append(first.view(np.int64))
                    nodes.append(np.full(len(first), node))
                    sizes.append(np.full(len(first), len(s)))
            if ngrams:
                yield pd.DataFrame({"ngram": np.concatenate(ngrams), "node": np.concatenate(nodes), "n": np.concatenate(sizes)})
    return run


def _sets(size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"node": batch["node"], "row": [shingle_set(t, size).tobytes() for t in batch["text"]]})
    return run


def _reach(percent: int):
    """The rows of ``a`` and ``b`` whose overlap reaches the threshold."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["row_a"], batch["row_b"]):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                overlap = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * overlap >= percent * (len(x) + len(y) - overlap))
            yield batch.loc[keep, ["a", "b"]]
    return run


def _sizes_allow(percent: int) -> Column:
    return F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent


def _differing_bits() -> Column:
    return sum((F.bit_count(F.col(f"sketch_a.{c}").bitwiseXOR(F.col(f"sketch_b.{c}"))) for c in SKETCH), F.lit(0))


def _sketches_allow(percent: int) -> Column:
    return _differing_bits() * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard similarity of ``percent`` or more of their ``words``-word shingles.

    ``docs`` has a long ``doc_id`` and ``text``; other columns are ignored.  The result has
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that can be reached
    by links.  A shorter text is one shingle of all its words.  Texts without words, null
    included, link with nothing.  Repeated ids are repeated in the result.
    """
    docs = docs.select("doc_id", "text")
    sketch_type = "".join(f", {c} long" for c in SKETCH)
    found = keep_table(docs.mapInPandas(_signatures(words), "doc_id long, n long, id long, is_doc boolean" + sketch_type))
    signed = found.where("is_doc").select("doc_id", F.col("n").alias("n_shingles"), F.col("id").alias("node"))
    often = found.where("not is_doc").groupBy("id").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "id").limit(FREQUENT)
    frequent = np.array([r["id"] for r in often.collect()], np.int64).view(np.uint64)

    columns = docs.mapInPandas(_first_columns(words, percent, frequent), "ngram long, node long, n long")
    columns = keep_table(columns)
    shared = columns.groupBy("ngram").agg(F.min("node").alias("x"), F.max("node").alias("y")).where("x < y").select("ngram")
    block = keep_table(columns.join(shared, "ngram").distinct())

    nodes = signed.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    sketches = found.where("is_doc and n > 0").groupBy(F.col("id").alias("node")).agg(*[F.first(c).alias(c) for c in SKETCH])
    sketches = keep_table(sketches.select("node", F.struct(*SKETCH).alias("sketch")))

    def linked(pairs: DataFrame) -> DataFrame:
        pairs = keep_table(pairs.select("a", "b"))
        needed = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        chosen = keep_table(nodes.join(needed, "node"))
        if chosen.count() <= MOST_BROADCAST:
            chosen = F.broadcast(chosen)
        # Repeated ids can repeat a document, but its row is the same.
        texts = docs.join(chosen, "doc_id").select("node", "text")
        rows = keep_table(texts.mapInPandas(_sets(words), "node long, row binary")).dropDuplicates(["node"])
        a, b = rows.toDF("a", "row_a"), rows.toDF("b", "row_b")
        return keep_table(pairs.join(a, "a").join(b, "b").mapInPandas(_reach(percent), "a long, b long"))

    def in_mixed_columns(groups: DataFrame) -> DataFrame:
        """The block's columns with rows of different groups; ``least`` is the first group."""
        here = block.join(groups, "node")
        mixed = here.groupBy("ngram").agg(F.min("label").alias("least"), F.max("label").alias("most")).where("least < most")
        return here.join(mixed.drop("most"), "ngram")

    all_nodes = keep_table(block.select("node").distinct())
    links, groups = None, all_nodes.withColumn("label", F.col("node"))

    def add_links(pairs: DataFrame) -> None:
        nonlocal links, groups
        new = linked(pairs)
        links = new if links is None else links.union(new)
        groups = keep_table(connected_components(all_nodes, links))

    for turn, leaders in enumerate(LEADERS):
        here = in_mixed_columns(groups)
        drawn = F.xxhash64("node", F.lit(turn))
        lead = here.groupBy("ngram", F.pmod(drawn, F.lit(leaders))).agg(F.min_by(F.struct("node", "n", "label"), drawn).alias("lead"))
        pairs = (
            here.join(lead, "ngram").where("label <> lead.label")
            .select(F.col("node").alias("a"), F.col("n").alias("n_a"), F.col("lead.node").alias("b"), F.col("lead.n").alias("n_b"), F.col("lead.label").alias("label_b"))
            .where(_sizes_allow(percent)).groupBy("a", "b", "n_a", "n_b", "label_b").count()
        )
        # Only rows that share half of their block are likely to link; the last step misses none.
        likely = pairs.where(F.col("count") * 2 * 100 >= F.col("n_a") * (100 - percent))
        likely = likely.join(sketches.toDF("a", "sketch_a"), "a").join(sketches.toDF("b", "sketch_b"), "b").where(_sketches_allow(percent))
        # Most rows link with their nearest leader; the next round tries the nearest one of each other group.
        nearest = F.min_by("b", F.struct(_differing_bits(), F.xxhash64("a", "b"))).alias("b")
        add_links(likely.groupBy("a", *["label_b"][:turn]).agg(nearest))

    here = in_mixed_columns(groups).join(sketches, "node")
    # Of two rows in different groups, one at least is outside the column's first group.
    a = here.where("label <> least").select("ngram", F.col("node").alias("a"), F.col("n").alias("n_a"), F.col("label").alias("label_a"), F.col("sketch").alias("sketch_a"), "least")
    b = here.select("ngram", F.col("node").alias("b"), F.col("n").alias("n_b"), F.col("label").alias("label_b"), F.col("sketch").alias("sketch_b"))
    pairs = a.join(b, "ngram").where(
        (F.col("label_a") != F.col("label_b")) & ((F.col("a") < F.col("b")) | (F.col("label_b") == F.col("least")))
        & _sizes_allow(percent) & _sketches_allow(percent)
    )
    sums = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "n_a", "n_b", "sketch_a", "sketch_b").groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("overlap"), F.first(F.greatest("n_a", "n_b")).alias("larger"), F.first(F.col("n_a") + F.col("n_b")).alias("both"),
        F.first(_differing_bits()).alias("bits"),
    )
    # Beyond the block, the overlap grows by what the larger row has left at most.
    most = F.col("overlap") + F.ceil(F.col("larger") * percent / 100) - 1
    left = keep_table(sums.where(most * (100 + percent) >= F.col("both") * percent).select("a", "b", "bits"))

    def apart() -> DataFrame:
        """The pairs left whose rows are still in different groups."""
        labels = groups.toDF("a", "label_a"), groups.toDF("b", "label_b")
        return left.join(labels[0], "a").join(labels[1], "b").where("label_a <> label_b")

    # One link joins two groups, so the nearest row of each other group is tried before all of them.
    add_links(apart().groupBy("a", "label_b").agg(F.min_by("b", F.struct("bits", "b")).alias("b")))
    add_links(apart())

    smallest = nodes.join(groups, "node").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    component = nodes.join(groups.join(smallest, "label"), "node", "left").select(
        "node", F.coalesce("component_id", "doc_id").alias("component_id")
    )
    return signed.join(component, "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word shingles."""
    return similar_groups(documents(spark, data_dir), words=4, percent=85)
