"""Learned and heuristic models over the post corpus, trained with Spark ML.

Features are built with column expressions and hashed into fixed-width sparse
vectors, so model size does not grow with the vocabulary. Training and
scoring are distributed Spark ML stages; nothing is collected to the driver
except fitted model coefficients.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postsift.functions.text import mentions, words
from postsift.functions.times import utc_date
from postsift.operators import ranking, rules as rules_op, sessions
from postsift.operators.counts import found_for, numbered_counts, numbered_posts
from postsift.operators.match import RuleTable, match_with_rule_table, send_rules
from postsift.session import checkpointed, scratch_path
from postsift.sources import tables

#: Posts of a training partition, about; a boosted tree model keeps them in memory and reads them many times.
TRAINING_POSTS = 100_000


def holdout(id_col: str = "id") -> Column:
    """Evaluation split: posts whose id ends in 0; the rest train."""
    return F.pmod(F.col(id_col), F.lit(10)) == 0


def char_trigrams(ws: Column) -> Column:
    """Character trigrams of every word; words shorter than three characters stay whole."""
    return F.flatten(
        F.transform(
            ws,
            lambda w: F.when(
                F.length(w) >= 3,
                F.transform(F.sequence(F.lit(1), F.length(w) - 2), lambda i: F.substring(w, i, 3)),
            ).otherwise(F.array(w)),
        )
    )


def text_features(text: str | Column) -> Column:
    """Words (prefixed ``w:``) and character trigrams of the non-mention tokens."""
    ws = words(text)
    return F.concat(F.transform(ws, lambda w: F.concat(F.lit("w:"), w)), char_trigrams(ws))


def language_classifier(spark: SparkSession, tables_dir: str, num_features: int = 1 << 18) -> DataFrame:
    """Predicted language of held-out posts from their text (multinomial naive Bayes).

    Trained on labelled posts (text and a language other than ``und``) outside
    the holdout; returns ``id, lang, predicted`` for the labelled holdout posts.
    """
    labelled = (
        tables.posts(spark, tables_dir)
        .select("id", "text", "lang")
        .where(F.col("text").isNotNull() & F.col("lang").isNotNull() & (F.col("lang") != "und"))
        .withColumn("feats", text_features("text"))
    )
    indexer = StringIndexer(inputCol="lang", outputCol="label").fit(labelled.where(~holdout()))
    tf = HashingTF(inputCol="feats", outputCol="features", numFeatures=num_features)
    nb = NaiveBayes(modelType="multinomial", smoothing=0.5, featuresCol="features", labelCol="label")
    back = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    model = Pipeline(stages=[indexer, tf, nb]).fit(labelled.where(~holdout()))
    scored = back.transform(model.transform(labelled.where(holdout())))
    return scored.select("id", "lang", "predicted")


def _engagement_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = tables.posts(spark, tables_dir)
    imp = F.col("public_metrics.impression_count")
    return posts.where(imp.isNotNull()).select(
        "id",
        "author_id",
        F.coalesce("lang", F.lit("none")).alias("lang"),
        F.coalesce(F.col("is_retweet").cast("double"), F.lit(0.5)).alias("retweet"),
        F.hour(F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("created_at").cast("timestamp_ntz"))).cast("double").alias("hour"),
        F.dayofweek(utc_date("created_at")).cast("double").alias("dow"),
        F.coalesce(F.length("text"), F.lit(0)).cast("double").alias("chars"),
        F.size(mentions("text")).cast("double").alias("n_mentions"),
        F.log1p(imp.cast("double")).alias("y"),
    )


def engagement_predictor(spark: SparkSession, tables_dir: str, smoothing: float = 20.0) -> DataFrame:
    """Predicted ln(1 + impressions) of held-out posts from author, language, time and text.

    The author enters as a smoothed mean of the training target over that
    author's training posts (posts per author also enter), so one hot account
    is one feature value, not one model column. Training rows see the mean of
    their author's other posts (leave one out), so the model learns how far to
    trust it exactly as it will be used on new posts. A gradient-boosted tree
    model combines it with language, repost flag, hour, weekday, length and
    mentions. Training posts are dealt out by id, so a prolific author's posts
    don't meet in one task.
    """
    data = _engagement_frame(spark, tables_dir)
    train = data.where(~holdout())
    prior, n = train.agg(F.avg("y"), F.count(F.lit(1))).first()
    author_stats = train.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("a_n"), F.sum("y").alias("a_sum")
    )
    own = F.when(~holdout(), F.col("y")).otherwise(F.lit(0.0))
    own_n = F.when(~holdout(), F.lit(1.0)).otherwise(F.lit(0.0))
    enc = (
        data.join(author_stats, "author_id", "left")
        .withColumn("a_n", F.coalesce("a_n", F.lit(0)).cast("double") - own_n)
        .withColumn(
            "author_mean",
            (F.coalesce("a_sum", F.lit(0.0)) - own + F.lit(smoothing * prior))
            / (F.col("a_n") + F.lit(smoothing)),
        )
    )
    lang_idx = StringIndexer(inputCol="lang", outputCol="lang_i", handleInvalid="keep")
    lang_oh = OneHotEncoder(inputCols=["lang_i"], outputCols=["lang_v"], handleInvalid="keep")
    assemble = VectorAssembler(
        inputCols=["author_mean", "a_n", "retweet", "hour", "dow", "chars", "n_mentions", "lang_v"],
        outputCol="features",
    )
    gbt = GBTRegressor(featuresCol="features", labelCol="y", maxIter=20, maxDepth=4, seed=7)
    model = Pipeline(stages=[lang_idx, lang_oh, assemble, gbt]).fit(
        enc.where(~holdout()).repartition(n // TRAINING_POSTS + 1, "id")
    )
    return model.transform(enc.where(holdout())).select(
        "id", F.col("y").alias("actual"), F.col("prediction").alias("predicted")
    )


def _written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as read back from a new folder of its own."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def topic_clusters(
    spark: SparkSession, tables_dir: str, k: int = 8, top_terms: int = 8, num_features: int = 1 << 14
) -> DataFrame:
    """Topics of the saved searches' matches: k-means over TF-IDF of the posts' words.

    Each distinct matching post is clustered once, and posts per search and
    topic are counted without a row for each match. The result has one row per
    (query, topic) with the query's posts in that topic, their share of the
    query, and the topic's most widespread words.
    """
    searches = send_rules(rules_op.rules(tables.saved_searches(spark, tables_dir)))
    posts = tables.posts(spark, tables_dir).select("id", words("text").alias("ws"), "text", "lang", "is_retweet")
    single = isinstance(searches, RuleTable)  # the list is too long to send to all executors
    if single:
        found = match_with_rule_table(searches, posts).select("query", "id", "ws")
    else:
        every = searches.names.select("query", F.lit("every search").alias("group"))
        found = found_for(searches, numbered_posts(searches, posts), every).drop("group")
    # Found posts feed both the model and the per-query counts; k-means passes
    # over its input many times, so both are written once, as compressed columns.
    found = _written(found, "found-posts")
    docs = found.select("id", "ws").dropDuplicates(["id"])
    tf = HashingTF(inputCol="ws", outputCol="tf", numFeatures=num_features)
    idf = IDF(inputCol="tf", outputCol="features")
    featurized = Pipeline(stages=[tf, idf]).fit(docs).transform(docs).select("id", "ws", "features")
    featurized = _written(featurized, "topic-features")
    km = KMeans(k=k, seed=11, featuresCol="features", predictionCol="topic", maxIter=30)
    assigned = km.fit(featurized).transform(featurized).select(
        "id", "ws", F.col("topic").cast("int").alias("topic")
    )
    term_counts = (
        assigned.select("topic", F.explode("ws").alias("word"))
        .groupBy("topic", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    terms = (
        ranking.top_k(term_counts, ["topic"], [F.col("n").desc(), F.col("word").asc()], top_terms)
        .groupBy("topic")
        .agg(F.array_sort(F.collect_list(F.struct("rank", "word"))).alias("r"))
        .select("topic", F.transform("r", lambda x: x["word"]).alias("top_terms"))
    )
    topics = found.drop("ws").join(assigned.select("id", "topic"), "id")
    if single:
        per_query = topics.groupBy("query", "topic").agg(F.count(F.lit(1)).alias("posts"))
    else:
        per_query = numbered_counts(searches, topics, ["topic"], few=True)
    share = F.col("posts") / F.sum("posts").over(Window.partitionBy("query"))
    return per_query.join(terms, "topic", "left").select(
        "query", "topic", "posts", share.alias("share"), F.coalesce("top_terms", F.array().cast("array<string>")).alias("top_terms")
    )


def bot_account_detection(
    spark: SparkSession, tables_dir: str, min_posts: int = 20, tail: float = 0.01
) -> DataFrame:
    """Accounts that post like automation: fast, regular, repetitive, mostly reposting.

    Signals per author: posts per active day, regularity of the gaps between
    posts (coefficient of variation, low is machine-like), share of posts
    repeating an earlier text, and repost share. Each signal counts when the
    account sits in the extreme ``tail`` of accounts with at least
    ``min_posts`` posts (thresholds from approximate percentiles, four scalars
    read once); accounts with two or more signals are flagged.
    """
    posts = tables.posts(spark, tables_dir).select("author_id", "created_at", "text", "is_retweet")
    texts = posts.groupBy("author_id", F.when(F.col("text").isNull(), F.monotonically_increasing_id()).otherwise(F.xxhash64("text")).alias("h")).agg(F.count(F.lit(1)).alias("c"))
    repetition = texts.groupBy("author_id").agg(
        F.sum("c").alias("posts"), F.count(F.lit(1)).alias("distinct_texts")
    )
    activity = posts.groupBy("author_id").agg(
        F.count_distinct(utc_date("created_at")).alias("active_days"),
        F.avg(F.coalesce(F.col("is_retweet").cast("double"), F.lit(0.0))).alias("retweet_share"),
    )
    gaps = sessions.gap_stats(posts, ["author_id"], "created_at")
    profiles = tables.authors(spark, tables_dir).select("author_id", "username")
    feats = (
        repetition.join(activity, "author_id")
        .join(gaps, "author_id", "left")
        .withColumn("posts_per_day", F.col("posts") / F.col("active_days"))
        .withColumn("duplicate_share", 1 - F.col("distinct_texts") / F.col("posts"))
        .withColumn("gap_cv", F.col("gap_std_s") / F.col("gap_mean_s"))
    ).transform(checkpointed)
    hi, lo = 1.0 - tail, tail
    t = feats.where(F.col("posts") >= min_posts).agg(
        F.percentile_approx("posts_per_day", hi).alias("ppd"),
        F.percentile_approx("gap_cv", lo).alias("cv"),
        F.percentile_approx("duplicate_share", hi).alias("dup"),
        F.percentile_approx("retweet_share", hi).alias("rt"),
    ).first()

    def above(col: str, threshold) -> F.Column:
        return F.when(F.lit(threshold).isNotNull() & (F.col(col) >= F.lit(threshold)), 1).otherwise(0)

    score = (
        above("posts_per_day", t["ppd"])
        + F.when(F.lit(t["cv"]).isNotNull() & (F.col("gap_cv") <= F.lit(t["cv"])), 1).otherwise(0)
        + F.when((F.col("duplicate_share") > 0) & (F.col("duplicate_share") >= F.lit(t["dup"])), 1).otherwise(0)
        + above("retweet_share", t["rt"])
    )
    return (
        feats.withColumn("score", score)
        .withColumn("is_bot", (F.col("posts") >= min_posts) & (F.col("score") >= 2))
        .join(profiles, "author_id", "left")
        .select(
            "author_id",
            "username",
            "posts",
            "active_days",
            "posts_per_day",
            "gap_cv",
            "duplicate_share",
            "retweet_share",
            "score",
            "is_bot",
        )
    )
