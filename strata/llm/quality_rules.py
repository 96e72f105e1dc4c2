"""Document quality: plain count rules, then likeness to trusted text.

Every document is scored by how much likelier its words are in trusted text
than in the corpus as a whole.  Word unigrams and bigrams are hashed into a
fixed number of buckets; the trusted documents and the whole corpus each give a
multinomial over the buckets; a document's score is the mean over its n-grams
of log(p_trusted / p_corpus).  A document is kept when that mean reaches the
threshold, so the verdict never depends on chance or on other documents' order.

Everything runs as Spark SQL expressions.  The corpus is counted by a map-side
aggregate of at most ``buckets`` rows per task, and no text is shuffled.

Defined cases: a null or blank text has no words, fails the base rules and is
not kept; without trusted documents every score is 0, so only the base rules
decide.  Extra columns of the input do not matter.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import read_table

SPACES = r"[\\x20\\x09-\\x0D]+"
BUCKETS = 10_000
MAX_TRUSTED = 20_000
MIN_MEAN_LOG_RATIO = -0.1


def with_words(docs: DataFrame, *carried: str) -> DataFrame:
    """``doc_id``, ``text``, its ``words``, their 64-bit hashes, and the ``carried`` columns."""
    return (
        docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "coalesce(text, '') AS text", *carried)
        .selectExpr("*", f"filter(split(text, '{SPACES}'), w -> w <> '') AS words")
        .selectExpr("*", "transform(words, w -> xxhash64(w)) AS hashes")
    )


def with_buckets(words: DataFrame, buckets: int) -> DataFrame:
    """Adds the hash bucket of every word and of every pair of adjacent words."""
    return words.selectExpr(
        "*",
        f"""concat(
            transform(hashes, h -> CAST(pmod(h, {buckets}) AS INT)),
            transform(slice(hashes, 2, greatest(size(hashes) - 1, 0)),
                      (h, i) -> CAST(pmod(xxhash64(hashes[i], h), {buckets}) AS INT))) AS grams""",
    )


def trusted_sample(labels: DataFrame, most: int = MAX_TRUSTED) -> DataFrame:
    """Ids of at most ``most`` trusted documents, always the same ones."""
    return (
        labels.where("quality = 1 AND doc_id IS NOT NULL")
        .select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    )


def log_ratios(docs: DataFrame, labels: DataFrame, buckets: int = BUCKETS, max_trusted: int = MAX_TRUSTED) -> list[float]:
    """log(p_trusted / p_corpus) of every bucket, add-one smoothed.

    The corpus side counts all documents.  The trusted side is fitted on at most
    ``max_trusted`` labelled documents, which bounds the broadcast of their ids.
    """
    trusted = F.broadcast(trusted_sample(labels, max_trusted).withColumn("trusted", F.lit(1)))
    counts = (
        with_buckets(with_words(docs), buckets).select("doc_id", "grams")
        .join(trusted, "doc_id", "left")
        # outer: for the inner one, Spark infers a filter that would work out the hashes once per word
        .select("trusted", F.explode_outer("grams").alias("bucket"))
        .groupBy("bucket").agg(F.count("*").alias("corpus"), F.count("trusted").alias("trusted"))
        .where("bucket IS NOT NULL")
        .collect()  # one row per bucket
    )
    corpus, target = [1] * buckets, [1] * buckets
    for row in counts:
        corpus[row.bucket] += row.corpus
        target[row.bucket] += row.trusted
    if sum(target) == buckets:
        return [0.0] * buckets
    shift = math.log(sum(corpus)) - math.log(sum(target))
    return [math.log(t) - math.log(c) + shift for t, c in zip(target, corpus)]


#: Words inside three-word windows that occur at least twice in the text.
REPEATED_WORDS = """
    CASE WHEN size(array_distinct(windows)) = size(windows) THEN 0L ELSE
      element_at(transform(array(sort_array(transform(windows, (h, i) -> struct(h, i)))), sorted ->
        element_at(transform(array(sort_array(transform(
            filter(sorted, (x, k) -> coalesce(get(sorted, k - 1).h = x.h, false) OR coalesce(get(sorted, k + 1).h = x.h, false)),
            x -> x.i))), at ->
          aggregate(transform(at, (p, k) -> least(3, coalesce(get(at, k + 1) - p, 3))), 0L, (a, b) -> a + b)), 1)), 1)
    END"""


def score(docs: DataFrame, ratios: list[float], threshold: float = MIN_MEAN_LOG_RATIO, *carried: str) -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``log_ratio`` and ``kept``."""
    weights = F.split(F.lit(",".join(map(repr, ratios))), ",").cast("array<double>")
    counted = (
        with_buckets(with_words(docs, *carried), len(ratios))
        .withColumn("log_ratio", F.aggregate("grams", F.lit(0.0), lambda s, g: s + weights[g]) / F.greatest(F.size("grams"), F.lit(1)))
        .selectExpr(
            "*",
            "transform(slice(hashes, 1, greatest(size(hashes) - 2, 0)), (h, i) -> xxhash64(h, hashes[i + 1], hashes[i + 2])) AS windows",
            r"filter(split(text, '\n'), l -> l rlike '[^\\x20\\x09-\\x0D]') AS lines",
        )
        .selectExpr(
            "doc_id", "CAST(size(words) AS BIGINT) AS n_words",
            "CAST(char_length(array_join(words, '')) AS BIGINT) AS word_chars",
            "CAST(regexp_count(text, '[#*$%&|<>]') AS BIGINT) AS n_symbols",
            "CAST(size(lines) - size(array_distinct(lines)) AS BIGINT) AS n_dup_lines",
            f"{REPEATED_WORDS} AS n_repeat_words", "log_ratio", *carried,
        )
    )
    return (
        counted.withColumn("base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words"))
        .withColumn("kept", ~F.col("base_failed") & (F.col("log_ratio") >= threshold))
    )


def judge(docs: DataFrame, labels: DataFrame, threshold: float = MIN_MEAN_LOG_RATIO, **fit) -> DataFrame:
    """Fits the two multinomials and scores every document of ``docs``."""
    return score(docs, log_ratios(docs, labels, **fit), threshold)


def keep_good(docs: DataFrame, labels: DataFrame, **fit) -> DataFrame:
    """The documents that pass, with all their columns; nothing is joined back."""
    whole = docs.select("doc_id", "text", F.struct("*").alias("document"))
    scored = score(whole, log_ratios(docs, labels, **fit), MIN_MEAN_LOG_RATIO, "document")
    # the task number keeps Spark from moving the filter below the word lists, which it would rebuild for every word
    return scored.withColumn("task", F.spark_partition_id()).where("kept AND task >= 0").select("document.*")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every document of the corpus."""
    return judge(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
