"""Estimates, samples and learned groupings over the export log.

* Distinct counts and quantiles use Spark's mergeable sketches (HyperLogLog++ and the
  Greenwald-Khanna summary behind ``percentile_approx``), combined map-side.
* Top assignees are counted exactly with one partial aggregation per (project, assignee); at this
  cardinality an exact count is cheaper than any sketch and trivially within its error bound.
* Sampling decides per key from a seeded hash, so the sample does not depend on partitioning.
* Near-duplicate summaries use an exact set-similarity join (prefix and length filtering) over
  distinct token sets.
"""

from __future__ import annotations

import math
from itertools import combinations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.ranking import top_n
from ..sources.tables import materialize
from .exportlog import current_state, load_log

# Relative standard deviation for distinct-count sketches (about 3% at three deviations).
DISTINCT_RSD = 0.01
# Accuracy of percentile sketches: rank error at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000
# Improvement categories the classifier learns.
LABELS = ("PERF", "QUAL", "Others")
# Tokens of a summary: maximal runs of Unicode letters and digits, after case folding.
TOKEN_REGEX = r"[\p{L}\p{N}]+"
# Near duplicates meet on so many shared tokens at once if the larger set has at most so many tokens;
# longer ones meet on single tokens. More at once leave fewer candidates, but a set has more choices.
MEETING_TOKENS = ((10, 4), (30, 2))


def approx_distinct_assignees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per project: estimated number of distinct assignee spellings."""
    log = load_log(spark, tables_dir, ["project", "assignee"])
    return log.groupBy("project").agg(
        F.approx_count_distinct("assignee", DISTINCT_RSD).cast("double").alias("assignees")
    )


def approx_summary_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per project: median, 90th and 99th percentile of summary length in code points."""
    log = load_log(spark, tables_dir, ["project", "summary"]).where(F.col("summary").isNotNull())
    q = F.percentile_approx(F.char_length("summary"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = log.groupBy("project").agg(F.count("*").alias("rows"), q.alias("_q"))
    return agg.select(
        "project", "rows", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def approx_top_assignees(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """Per project: the ``top`` most frequent assignees with their row counts."""
    log = load_log(spark, tables_dir, ["project", "assignee"]).where(F.col("assignee").isNotNull())
    counts = log.groupBy("project", "assignee").agg(F.count("*").alias("rows_est"))
    ranked = top_n(counts, ["project"], [F.col("rows_est").desc(), F.col("assignee").asc()], top)
    return ranked.select("project", "rank", "assignee", "rows_est")


def seeded_choice(key: Column, fraction: float, seed: int) -> Column:
    """True for a key with probability ``fraction``, decided by a seeded 64-bit hash of the key."""
    scale = 1_000_000
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(scale)) < F.lit(int(round(fraction * scale)))


def sample_issues_per_project(spark: SparkSession, tables_dir: str, fraction: float = 0.1,
                              seed: int = 17) -> DataFrame:
    """A random ``fraction`` of the current issues of every project, the same for the same seed."""
    state = current_state(load_log(spark, tables_dir))
    return state.where(seeded_choice(F.col("key"), fraction, seed)).select(
        "key", "project", "status", "assignee", "summary"
    )


def normalized_name(name: Column | str) -> Column:
    """A person's name without differences of case, Unicode form or white space. NULL stays
    NULL. Spark has no NFKC function, so this is Python's, once for each spelling in a batch."""
    import unicodedata

    def norm(s: str) -> str:
        return " ".join(unicodedata.normalize("NFKC", s).casefold().split())

    @F.pandas_udf(T.StringType())
    def normalize(names: pd.Series) -> pd.Series:
        return names.map({x: norm(x) for x in names.dropna().unique()})

    return normalize(name)


def assignee_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People whose display name is spelled several ways that differ only by case, Unicode form
    or white space. Spellings are reduced to distinct values first, so the Unicode
    normalisation (Python's ``unicodedata``; Spark has no NFKC function) runs once per spelling."""
    log = load_log(spark, tables_dir, ["assignee"]).where(F.col("assignee").isNotNull())
    spellings = log.groupBy("assignee").agg(F.count("*").alias("rows"))
    normed = spellings.withColumn("norm", normalized_name("assignee"))
    agg = normed.groupBy("norm").agg(
        F.array_sort(F.collect_list("assignee")).alias("spellings"), F.sum("rows").alias("rows")
    )
    return agg.where(F.size("spellings") >= 2)


def _case_fold_udf():
    @F.pandas_udf(T.StringType())
    def case_fold(texts: pd.Series) -> pd.Series:
        return texts.str.casefold()

    return case_fold


def summary_tokens(summary: Column) -> Column:
    """Distinct tokens of a summary (runs of letters and digits, case-folded with Python's tables:
    Spark only lower-cases, which keeps spellings such as 'ß' and 'SS' apart)."""
    return F.array_distinct(F.regexp_extract_all(_case_fold_udf()(summary), F.lit(TOKEN_REGEX), 0))


def _meeting_places(threshold: float) -> tuple[list[tuple[int, int, int, list[int]]], int]:
    """(n, above, left, places) for each choice of tokens on which a set of ``n`` tokens meets sets it may be
    similar to, where the larger of both has more than ``above`` tokens; and the ``above`` of single tokens.

    ``left`` counts the chosen tokens and those after them."""
    eps, above, found = 1e-9, 0, []
    for upto, tokens in MEETING_TOKENS:
        # different sets share at least so many tokens if they are similar
        fewest = max(threshold * (above + 1), threshold / max(1 - threshold, eps))
        together = max(1, min(tokens, math.ceil(fewest - eps)))
        for n in range(1, upto + 1):
            if n >= (above + 1) * threshold - eps:
                leading = min(n, n - math.ceil(n * threshold - eps) + together)
                found += [(n, above, together + n - 1 - places[-1], list(places)) for places in combinations(range(leading), together)]
        above = upto
    return found, above


def summary_near_duplicates(spark: SparkSession, tables_dir: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of current issues in one project whose summary token sets are different but have
    Jaccard similarity at least ``threshold``.

    An exact set-similarity join by prefix filtering. Keys sharing an identical token set are
    represented once by that set. If J(A, B) >= t then A and B share at least ceil(t * |A|)
    tokens, so under one global token order (rarest first, per project) their first m shared tokens
    are among the first |A| - ceil(t * |A|) + m tokens of A, and likewise of B. Candidates are the set
    pairs that agree in m such tokens, pass the length filter (t * |A| <= |B| <= |A| / t) and have enough
    tokens left: the m tokens are at most followed by the rest of the shorter remainder. With m = 4 for
    short summaries few candidates are not similar, also where a project has few different words. The
    similarity of every candidate is computed exactly. No qualifying pair can be missed.
    """
    eps = 1e-9
    state = current_state(load_log(spark, tables_dir, ["key", "project", "summary", "exported_at", "export_run",
                                                      "status", "assignee", "created", "improvement_type"]))
    # tokens are needed in several places and take a Python step, so they are computed once
    keyed = materialize(state.select("project", "key", F.array_sort(summary_tokens(F.col("summary"))).alias("tokens")).where(
        F.size("tokens") > 0
    ).withColumn("set_id", F.unhex(F.sha2(F.to_json(F.struct("project", "tokens")), 256))))
    sets = keyed.select("project", "set_id", "tokens").distinct()
    tok = sets.select("project", "set_id", F.explode("tokens").alias("token"))
    freq = tok.groupBy("project", "token").agg(F.count("*").alias("df"))
    ordered = tok.join(freq, ["project", "token"]).groupBy("project", "set_id").agg(
        F.array_sort(F.collect_list(F.struct("df", "token")))["token"].alias("tokens")).withColumn("n", F.size("tokens"))
    choices, above = _meeting_places(threshold)
    places = spark.createDataFrame(choices, "n int, above int, left int, places array<int>")
    several = ordered.join(F.broadcast(places), "n").select(
        "project", "set_id", "n", "above", "left", F.transform("places", lambda i: F.get("tokens", i)).alias("shared"))
    prefix_len = (F.col("n") - F.ceil(F.col("n") * F.lit(threshold) - F.lit(eps)) + 1).cast("int")
    single = ordered.where(F.col("n") >= (above + 1) * threshold - eps).select(
        "project", "set_id", "n", F.lit(above).alias("above"), F.posexplode(F.slice("tokens", F.lit(1), prefix_len)).alias("at", "token")
    ).select("project", "set_id", "n", "above", (F.col("n") - F.col("at")).alias("left"), F.array("token").alias("shared"))
    # a hash is enough to meet on, as every candidate is compared
    prefix = several.unionByName(single).withColumn("shared", F.xxhash64("project", "above", "shared"))
    a, b = prefix.alias("a"), prefix.alias("b")
    cand = a.join(b, (F.col("a.shared") == F.col("b.shared")) & (F.col("a.project") == F.col("b.project"))
                  & (F.col("a.set_id") < F.col("b.set_id"))
                  & (F.greatest("a.n", "b.n") > F.col("a.above"))
                  & (F.col("b.n") >= F.col("a.n") * threshold - eps)
                  & (F.col("a.n") >= F.col("b.n") * threshold - eps)
                  & (F.least("a.left", "b.left") >= (F.col("a.n") + F.col("b.n")) * threshold / (1 + threshold) - eps)).select(
        F.col("a.project").alias("project"), F.col("a.set_id").alias("set_a"), F.col("b.set_id").alias("set_b")
    ).distinct()
    toks = sets.select("set_id", "tokens")
    scored = cand.join(toks.withColumnRenamed("set_id", "set_a").withColumnRenamed("tokens", "ta"), "set_a").join(
        toks.withColumnRenamed("set_id", "set_b").withColumnRenamed("tokens", "tb"), "set_b"
    ).select(
        "project", "set_a", "set_b",
        (F.size(F.array_intersect("ta", "tb")) / F.size(F.array_union("ta", "tb"))).cast("double").alias("similarity"),
    ).where((F.col("similarity") >= threshold) & (F.col("similarity") < 1.0))
    ka = keyed.select(F.col("set_id").alias("set_a"), F.col("key").alias("k1"))
    kb = keyed.select(F.col("set_id").alias("set_b"), F.col("key").alias("k2"))
    pairs = scored.join(ka, "set_a").join(kb, "set_b")
    return pairs.select(
        "project", F.least("k1", "k2").alias("key_a"), F.greatest("k1", "k2").alias("key_b"), "similarity"
    )


def predict_improvement_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Improvement category predicted from summary words and project, for held-out keys (keys
    ending in '0'); trained on all other current issues with a known category.

    A multinomial logistic regression over counts of the words that occur in training. Its cost grows with
    the number of features, so words have no hashed places that nothing fills.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import CountVectorizer, IndexToString, StringIndexer

    state = current_state(load_log(spark, tables_dir)).where(F.col("improvement_type").isin(*LABELS))
    words = F.concat(summary_tokens(F.col("summary")), F.array(F.concat(F.lit("project="), F.col("project"))))
    data = materialize(state.select("key", "improvement_type", F.coalesce(words, F.array()).alias("words")))
    held_out = F.col("key").endswith("0")
    counter = CountVectorizer(inputCol="words", outputCol="features", vocabSize=1 << 18).fit(data.where(~held_out))
    counted = materialize(counter.transform(data).drop("words"))
    train, test = counted.where(~held_out), counted.where(held_out)
    labels = StringIndexer(inputCol="improvement_type", outputCol="label")
    model = Pipeline(stages=[labels, LogisticRegression(maxIter=50, regParam=0.01)]).fit(train)
    names = IndexToString(inputCol="prediction", outputCol="predicted", labels=model.stages[0].labels)
    return names.transform(model.transform(test.drop("improvement_type"))).select("key", "predicted")


def summary_topic_clusters(spark: SparkSession, tables_dir: str, topics: int = 12, seed: int = 7) -> DataFrame:
    """Recurring kinds of work: current issue summaries clustered into ``topics`` groups (k-means
    over TF-IDF of summary words), each with its size, project spread and most frequent words."""
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import HashingTF, IDF, Normalizer, StopWordsRemover

    state = current_state(load_log(spark, tables_dir)).select(
        "key", "project", F.coalesce(summary_tokens(F.col("summary")), F.array()).alias("tokens")
    )
    stop = StopWordsRemover(inputCol="tokens", outputCol="words")
    tf = HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 16)
    # Term counts are computed once and reused by every pass of the fit.
    counted = materialize(Pipeline(stages=[stop, tf]).fit(state).transform(state))
    idf = IDF(inputCol="tf", outputCol="tfidf")
    norm = Normalizer(inputCol="tfidf", outputCol="features")
    km = KMeans(k=topics, seed=seed, maxIter=30, featuresCol="features", predictionCol="topic")
    assigned = Pipeline(stages=[idf, norm, km]).fit(counted).transform(counted)
    sizes = assigned.groupBy("topic").agg(F.count("*").alias("issues"), F.countDistinct("project").alias("projects"))
    words = assigned.select("topic", F.explode("words").alias("word")).groupBy("topic", "word").count()
    top_words = top_n(words, ["topic"], [F.col("count").desc(), F.col("word").asc()], 5, "word_rank").groupBy(
        "topic").agg(F.array_sort(F.collect_list(F.struct("word_rank", "word"))).alias("_w"))
    return sizes.join(top_words, "topic", "left").select(
        F.col("topic").cast("int").alias("topic"), "issues", "projects",
        F.transform(F.coalesce("_w", F.array()), lambda s: s.getField("word")).alias("top_words"),
    )
