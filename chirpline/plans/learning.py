"""Models learned from the archive and the status feed, with Spark ML.

Every model is fitted on a deterministic split (rows whose id is divisible by 10 are
held out and never used for fitting) and applied to the held-out rows, so quality can
be judged on data the model has not seen.  Features are hashed: their width is fixed, no
word is left out, and no vocabulary is collected to the Spark driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    HashingTF,
    IDF,
    IndexToString,
    NGram,
    Normalizer,
    RegexTokenizer,
    StringIndexer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from chirpline.operators import archive as A
from chirpline.operators import statuses as S
from chirpline.operators.messages import is_spam
from chirpline.plans.archive_reports import kept_archive
from chirpline.plans.message_reports import decode_messages
from chirpline.sources.tables import distinct_statuses, read_table, status_feed
from chirpline.session import keep_table, use_utc

WORD_PATTERN = r"[^\p{L}\p{N}_]+"


def _held_out(id_col: str) -> F.Column:
    return (F.col(id_col) != 0) & (F.col(id_col) % 10 == 0)


def sentiment_model(spark: SparkSession, data_dir: str, features: int = 1 << 16, reg: float = 0.001) -> DataFrame:
    """Predicted sentiment of held-out archive tweets from their content (hashed words, ridge regression)."""
    use_utc(spark)
    rows = A.rated_sentiment(kept_archive(spark, data_dir, keep=["source_file", "line_no"]))
    labelled = rows.where(F.col("sentiment_value").between(-1.0, 1.0)).select(
        "source_file", "line_no", "tweetid", F.lower("content").alias("content"), F.col("sentiment_value").alias("label")
    )
    train = labelled.where(~_held_out("tweetid"))
    test = labelled.where(_held_out("tweetid"))
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="content", outputCol="words", pattern=r"\s+"),
        HashingTF(inputCol="words", outputCol="counts", numFeatures=features),
        Normalizer(inputCol="counts", outputCol="features"),  # so that long tweets do not outweigh the others
        LinearRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0,
                         maxIter=50, standardization=False, solver="l-bfgs"),
    ])
    model = pipeline.fit(train)
    return model.transform(test).select("source_file", "line_no", F.col("prediction").alias("predicted"))


def _letters(text: F.Column) -> F.Column:
    """Text without mentions, hashtags and links, lower-cased, padded with spaces."""
    plain = F.regexp_replace(text, r"(@|#)\S+|https?://\S+", " ")
    return F.concat(F.lit(" "), F.lower(plain), F.lit(" "))


def language_classifier(spark: SparkSession, data_dir: str, features: int = 1 << 18) -> DataFrame:
    """Predicted language of held-out statuses from their text (character 1-3 grams, naive Bayes)."""
    use_utc(spark)
    statuses = distinct_statuses(status_feed(spark, data_dir))
    labelled = statuses.where(F.col("lang").isNotNull() & (F.col("lang") != "und")).select(
        "status_id", "lang", F.split(_letters(F.col("text")), "").alias("chars")
    )
    train = labelled.where(~_held_out("status_id"))
    test = labelled.where(_held_out("status_id"))
    indexer = StringIndexer(inputCol="lang", outputCol="label", handleInvalid="keep")
    stages = [indexer]
    gram_cols = []
    for n in (1, 2, 3):
        stages.append(NGram(n=n, inputCol="chars", outputCol=f"g{n}"))
        gram_cols.append(f"g{n}")
    pipeline = Pipeline(stages=stages)
    prepared = pipeline.fit(train)
    tf = HashingTF(inputCol="grams", outputCol="features", numFeatures=features)
    train_vec = tf.transform(prepared.transform(train).withColumn("grams", F.concat(*gram_cols)))
    nb = NaiveBayes(featuresCol="features", labelCol="label", smoothing=0.1, modelType="multinomial").fit(train_vec)
    labels = prepared.stages[0].labelsArray[0]
    test_vec = tf.transform(prepared.transform(test).withColumn("grams", F.concat(*gram_cols)))
    predicted = IndexToString(inputCol="prediction", outputCol="predicted_lang", labels=labels).transform(
        nb.transform(test_vec)
    )
    return predicted.select("status_id", "predicted_lang")


def _distinct_words(text: F.Column) -> F.Column:
    """Distinct words in lower case; mentions, hashtags and links don't count, and null texts are empty."""
    plain = F.regexp_replace(F.coalesce(text, F.lit("")), r"(@|#)\S+|https?://\S+", " ")
    return F.array_distinct(F.array_remove(F.split(F.lower(plain), WORD_PATTERN), ""))


def group_by_words(rows: DataFrame, k: int, features: int = 1 << 14, starts: int = 4) -> DataFrame:
    """Put ``rows`` into ``k`` groups by the words of ``text``; adds the distinct ``words`` and the group as ``topic``.

    Words are hashed and weighted by how rare they are.  Groups are those of spherical
    k-means, from the random start that ends up closest to the texts.
    """
    # A text without words needs a direction too.
    marked = F.when(F.size("words") == 0, F.array(F.lit(""))).otherwise(F.col("words"))
    rows = rows.withColumn("words", _distinct_words(F.col("text"))).withColumn("marked", marked)
    prepare = Pipeline(stages=[
        HashingTF(inputCol="marked", outputCol="counts", numFeatures=features, binary=True),
        IDF(inputCol="counts", outputCol="weights"),
        Normalizer(inputCol="weights", outputCol="features"),
    ]).fit(rows)
    vectors = prepare.transform(rows).drop("marked", "counts", "weights")
    # The starts read only the vectors, from a copy with a fixed order of rows, so that reruns agree.
    fitted = keep_table(vectors.select("features"))
    kmeans = KMeans(featuresCol="features", predictionCol="topic", k=k, maxIter=40, distanceMeasure="cosine")
    models = [kmeans.copy({kmeans.seed: seed}).fit(fitted) for seed in range(starts)]
    return min(models, key=lambda m: m.summary.trainingCost).transform(vectors).drop("features")


def suggest_hashtags(statuses: DataFrame, k: int = 3, tags_per_word: int = 50, doubt: float = 10, habit: float = 3) -> DataFrame:
    """Suggest ``k`` hashtags for each held-out status: those that are common and that its words speak for.

    ``statuses`` has ``status_id``, ``text`` and ``tags`` (distinct hashtags).  A word speaks
    for a hashtag by how much more often statuses with the word have it than all do; only
    the hashtags that a word speaks for most are kept.  ``doubt`` is how many statuses without
    anything typical a word has to outweigh, and ``habit`` how much a hashtag's general share
    counts beside the words.
    """
    worded = keep_table(statuses.select("status_id", "tags", _distinct_words(F.col("text")).alias("words")))
    fit, held_out = worded.where("status_id % 10 <> 0"), worded.where("status_id % 10 = 0")
    total = fit.count()
    # Votes are many, so they carry a number for their hashtag instead of its text.
    used = keep_table(fit.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count("*").alias("uses")).withColumn("tag_no", F.monotonically_increasing_id()))
    seen = fit.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("texts"))
    both = fit.select("tags", F.explode("words").alias("word")).select("word", F.explode("tags").alias("tag")).groupBy("word", "tag").agg(F.count("*").alias("n"))
    weight = (F.col("n") - F.col("texts") * F.col("uses") / F.lit(total)) / (F.col("texts") + doubt)
    rank = F.row_number().over(Window.partitionBy("word").orderBy(F.desc("weight"), "tag"))
    spoken_for = (
        both.join(seen, "word").join(used, "tag").select("word", "tag", "tag_no", weight.alias("weight")).where("weight > 0")
        .withColumn("rank", rank).where(F.col("rank") <= tags_per_word)
        .groupBy("word").agg(F.collect_list(F.struct("tag_no", "weight")).alias("spoken_for"))
    )
    votes = held_out.select("status_id", F.explode("words").alias("word")).join(spoken_for, "word").select("status_id", F.inline("spoken_for"))
    # Of the hashtags that no word speaks for, only the most used ones can be among the best.
    usual = F.array(*[F.lit(r["tag_no"]) for r in used.orderBy(F.desc("uses"), "tag").limit(k).collect()]).cast("array<bigint>")
    votes = votes.union(held_out.select("status_id", F.explode(usual), F.lit(0.0)))
    score = F.round(F.col("votes") + habit * F.col("uses") / F.lit(total), 9)
    scores = votes.groupBy("status_id", "tag_no").agg(F.sum("weight").alias("votes")).join(used, "tag_no").select("status_id", "tag", score.alias("score"))
    place = F.row_number().over(Window.partitionBy("status_id").orderBy(F.desc("score"), "tag"))
    ranked = F.transform(F.array_sort(F.collect_list(F.struct("place", "tag"))), lambda x: x["tag"])
    best = scores.withColumn("place", place).where(F.col("place") <= k).groupBy("status_id").agg(ranked.alias("suggested"))
    return held_out.join(best, "status_id", "left").select(
        "status_id", F.coalesce("suggested", F.array().cast("array<string>")).alias("suggested"), F.col("tags").alias("actual")
    ).withColumn("hit", F.arrays_overlap("suggested", "actual"))


def subject_topics(spark: SparkSession, data_dir: str, k: int = 12) -> DataFrame:
    """Every status on a subject with its topic, found by the words of its text alone."""
    statuses = distinct_statuses(read_table(spark, data_dir, "subject_statuses")).select("status_id", "text")
    return group_by_words(statuses, k).select("status_id", "topic")


def hashtag_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three suggested hashtags for each held-out status of the feed, its own hashtags, and whether one was hit."""
    use_utc(spark)
    return suggest_hashtags(S.distinct_tag_sets(distinct_statuses(status_feed(spark, data_dir)), "status_id", "text"))


def subject_hashtag_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three suggested hashtags for each held-out status on a subject that has hashtags, and whether one was hit."""
    tags = F.array_distinct(F.filter("hashtags", lambda t: t.isNotNull()))
    statuses = distinct_statuses(read_table(spark, data_dir, "subject_statuses")).select("status_id", "text", tags.alias("tags"))
    found = suggest_hashtags(statuses).where(F.size("actual") > 0)
    return found.select("status_id", F.col("suggested").alias("suggestions"), "hit")


def spam_scores(messages: DataFrame, folds: int = 5, features: int = 1 << 16) -> DataFrame:
    """How much each account (``usr``) of decoded ``messages`` posts like job bots: ``messages`` and ``spam_score``, 0 to 1.

    Accounts with the bots' name prefix are the examples of spam.  Accounts are dealt into
    folds, and each fold is scored by a model fitted on the others, so no account is scored
    by a model that knows its messages or its name.  An account's score is the mean over its
    messages; in fitting, all accounts weigh the same, however much they post.
    """
    count_of = lambda name, column: F.concat(F.lit(f"{name}="), F.least(F.size(F.coalesce(column, F.array())), F.lit(5)))
    traits = F.concat(
        _distinct_words(F.col("tweet")), F.transform("hashtags", lambda t: F.concat(F.lit("#"), F.lower(t))),
        F.array(
            count_of("hashtags", "hashtags"), count_of("mentions", "mentions"), F.concat(F.lit("place="), F.col("place_name").isNotNull().cast("string")),
            F.concat(F.lit("located="), F.coalesce(F.col("geolocated").cast("string"), F.lit(""))), F.concat(F.lit("lang="), F.coalesce("lang", F.lit(""))),
            F.concat(F.lit("link="), F.coalesce(F.contains("tweet", F.lit("http")), F.lit(False)).cast("string")),
        ),
    )
    rows = keep_table(messages.select("usr", traits.alias("traits"), F.pmod(F.xxhash64("usr"), F.lit(folds)).alias("fold")))
    # The number of accounts grows with the topic, so the join must not pass them through the Spark driver.
    sizes = rows.groupBy("usr").agg((1 / F.count("*")).alias("weight")).hint("merge")
    labelled = rows.join(sizes, "usr").withColumn("label", is_spam(F.col("usr")).cast("double"))
    vectors = keep_table(HashingTF(inputCol="traits", outputCol="features", numFeatures=features, binary=True).transform(labelled).drop("traits"))
    model = LogisticRegression(weightCol="weight", regParam=0.001, maxIter=25, standardization=False)
    scored = [
        model.fit(vectors.where(F.col("fold") != fold)).transform(vectors.where(F.col("fold") == fold)).select("usr", vector_to_array("probability")[1].alias("p"))
        for fold in range(folds) if not vectors.where(F.col("fold") != fold).isEmpty()
    ]
    # A single fold has no others to learn from.
    scored = scored or [vectors.select("usr", F.lit(0.5).alias("p"))]
    return reduce(DataFrame.union, scored).groupBy("usr").agg(F.count("*").alias("messages"), F.avg("p").alias("spam_score"))


def spam_account_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account of the message topic with its number of messages and how much it posts like a job bot."""
    return spam_scores(decode_messages(spark, data_dir))


def tweet_topic_clusters(spark: SparkSession, data_dir: str, k: int = 8, terms: int = 8) -> DataFrame:
    """Every kept archive tweet's topic, by its words, and the words most typical of the topic.

    A word is typical if it is frequent in the topic and rare elsewhere.
    """
    use_utc(spark)
    tweets = kept_archive(spark, data_dir, keep=["source_file", "line_no"]).select("source_file", "line_no", F.col("content").alias("text"))
    grouped = keep_table(group_by_words(tweets, k))
    counts = grouped.select("topic", F.explode("words").alias("word")).groupBy("topic", "word").agg(F.count("*").alias("n"))
    weighted = counts.withColumn("weight", F.col("n") * F.col("n") / F.sum("n").over(Window.partitionBy("word")))
    rank = F.row_number().over(Window.partitionBy("topic").orderBy(F.desc("weight"), "word"))
    ranked = F.transform(F.array_sort(F.collect_list(F.struct("rank", "word"))), lambda x: x["word"])
    typical = weighted.withColumn("rank", rank).where(F.col("rank") <= terms).groupBy("topic").agg(ranked.alias("topic_terms"))
    return grouped.join(typical, "topic", "left").select("source_file", "line_no", "topic", "topic_terms")
