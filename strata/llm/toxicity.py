"""Toxic documents and the sentences that make them so.

Only whole documents are labelled, yet a document is toxic because of single
sentences.  The model therefore scores sentences: each is toxic with a
probability from a linear model over its words, and a document is toxic unless
all its sentences are harmless (noisy-or).  Training fits the word weights so
that this combination matches the document labels; the sentences with the
highest probability then show where the offence lies.

The model is fitted on at most ``PER_LABEL`` documents of each label, always the
same ones; every document is scored on its whole text.

Defined cases: a null or empty text has no sentence and gets the score of one
sentence without known words; without training documents of both labels the
model knows no words and gives every sentence the same low probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import read_table, texts

SENTENCE_END = re.compile(r"[.!?\n]+")
PER_LABEL, LEAST_DOCUMENTS, EPOCHS, RATE, SHRINK = 2500, 4, 150, 0.1, 2e-4


def sentences(text: str) -> list[set[str]]:
    """The distinct lower-case words of each sentence."""
    return [set(w) for s in SENTENCE_END.split(text.lower()) if (w := [x.strip(",;:()\"'") for x in s.split()])] or [set()]


@dataclass
class SentenceModel:
    bias: float = -6.0
    weights: dict[str, float] = field(default_factory=dict)

    def sentence_scores(self, text: str) -> list[float]:
        get, bias = self.weights.get, self.bias
        return [1 / (1 + math.exp(-max(-30, bias + sum([get(w, 0.0) for w in s])))) for s in sentences(text)]

    def score(self, text: str) -> tuple[float, int, float]:
        """The document's probability, and its worst sentence with its own."""
        each = self.sentence_scores(text)
        harmless = math.exp(math.fsum(math.log1p(-min(p, 1 - 1e-12)) for p in each))
        worst = max(range(len(each)), key=each.__getitem__)
        return 1 - harmless, worst, each[worst]


def fit(documents: list[tuple[str, int, float]]) -> SentenceModel:
    """Fits the model to (text, label, weight) by gradient steps on the document likelihood."""
    labels, share = np.array([y for _, y, _ in documents], float), np.array([w for *_, w in documents])
    if len(set(labels)) < 2:
        return SentenceModel()
    seen = Counter(w for t, _, _ in documents for w in set().union(*sentences(t)))
    place = {w: i for i, w in enumerate(sorted(w for w, n in seen.items() if n >= LEAST_DOCUMENTS))}
    # split again rather than hold every sentence's words
    split = [[np.array([place[w] for w in s if w in place], np.int32) for s in sentences(t)] for t, _, _ in documents]
    document = np.repeat(np.arange(len(split)), [len(s) for s in split])
    rows = [s for d in split for s in d]
    sentence, word = np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.concatenate(rows).astype(np.int64)
    share = share / share.sum()
    x = np.zeros(len(place) + 1)
    x[-1] = -6.0
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, EPOCHS + 1):
        z = x[-1] + np.bincount(sentence, x[word], len(rows))
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        harmless = np.exp(np.bincount(document, np.log1p(-np.minimum(p, 1 - 1e-9)), len(split)))
        toxic = np.maximum(1 - harmless, 1e-9)
        # d loss / d z of a sentence: p for a clean document, -p * harmless / toxic for a toxic one
        slope = (share * np.where(labels == 1, -harmless / toxic, 1.0))[document] * p
        gradient = np.append(np.bincount(word, slope[sentence], len(place)), slope.sum())
        gradient[:-1] += SHRINK * np.sign(x[:-1])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        x -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return SentenceModel(float(x[-1]), {w: float(x[i]) for w, i in place.items() if abs(x[i]) > 0.05})


def train(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> SentenceModel:
    """Fits on at most ``per_label`` documents of each label, weighted to the labels' true shares."""
    known = labels.where("toxic IN (0, 1)").select(F.col("doc_id").cast("long").alias("doc_id"), "toxic").dropDuplicates(["doc_id"])
    total = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    sample = known.where("toxic = 1").orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label).unionByName(
        known.where("toxic = 0").orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label))
    held = texts(docs).join(F.broadcast(sample), "doc_id").select("doc_id", "text", "toxic").collect()  # at most 2 * per_label texts
    return fit([(r.text, r.toxic, total[r.toxic] / min(total[r.toxic], per_label)) for r in sorted(held, key=lambda r: r.doc_id)])


def score(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """``doc_id``, ``score``, and the number (from 0) and score of the worst sentence."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # words of a bounded sample

    def run(batches):
        for batch in batches:
            found = [shared.value.score(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array([f[i] for f in found], t) for i, t in enumerate((pa.float64(), pa.int32(), pa.float64())))],
                ["doc_id", "score", "worst_sentence", "worst_score"])

    return texts(docs).mapInArrow(run, "doc_id long, score double, worst_sentence int, worst_score double")


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores every document by a model that has not seen a fifth of the labels."""
    held_out = F.expr("crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % 5 = 0")
    docs = read_table(spark, tables_dir, "documents")
    model = train(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", F.expr("IF(score >= 0.5, 1, 0)").alias("predicted"), "worst_sentence", "worst_score")
