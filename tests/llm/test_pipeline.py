"""The corpus pipeline's stages on invented documents with odd columns and characters."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.conftest import scratch_dir, spark

SCHEMA = "doc_id long, text string, left string, repeated int, copy string, size int, n_chars long"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)  # made-up words
    words = ["".join(rng.choices("abcdefgé", k=rng.randint(2, 8))) for _ in range(3000)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    passage, line = "é" * 3 + text(60) + "é" * 3, text(12)
    texts = [f"{text(90)} �\n{line}\n{text(40)} {passage if i % 3 == 0 else ''}{text(50)}" for i in range(24)]
    return [(i, t, "l", 1, "c", 2, len(t or "")) for i, t in enumerate([*texts, texts[0], texts[1] + " end", None, "", "short"])]


def test_stages_keep_columns_and_act(spark, scratch_dir, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    spark.createDataFrame([(i, 1, 0) for i in range(26)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, scratch_dir), "stage")
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")], name
        kept[name] = {r.doc_id: r for r in docs.collect()}
    assert set(kept["quality rules"]) == set(range(26))  # too short ones go
    assert set(kept["near duplicates"]) == set(range(24))  # copies go
    last = kept["repeated passages"]
    assert set(last) == set(range(24)) and all(r.n_chars == len(r.text) and r.left == "l" for r in last.values())
    assert all(r.text.count("�") == 1 for r in last.values())  # only the one that was there
    assert all(len(last[i].text) < len(kept["near duplicates"][i].text) - 150 for i in range(0, 24, 3))
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, scratch_dir).collect()
    assert {r.doc_id for r in packed} == set(range(24))


def test_empty_corpus(spark, scratch_dir):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).isEmpty()
