"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before kept, as Parquet in the session's shared
folder, so a lost executor or a failed stage never repeats earlier stages.

Defined cases: documents without text fail the quality rules and go; other columns are
kept as they are, whatever their names; an empty table gives no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import line_dedup, near_duplicates, packing, quality_rules, repeated_passages
from strata.llm.tables import read_table, stored


def with_text(docs: DataFrame, text: str, columns: list[str]) -> DataFrame:
    """``docs`` with a new text, and its length where the documents carry one."""
    changed = docs.withColumn("text", F.expr(text))
    return (changed.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in columns else changed).select(columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that fail the quality rules go."""
    return quality_rules.keep_good(docs, read_table(spark, tables_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lines that repeat an earlier document's line go; whole copies are left to the next stage."""
    return with_text(line_dedup.drop_repeated(docs), "text", docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies stays, that of the smallest id."""
    copies = stored(near_duplicates.link(docs).where("doc_id <> component_id").selectExpr("doc_id AS __copy"), "copies")
    return docs.join(copies, F.col("doc_id") == F.col("__copy"), "left_anti")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Passages that still occur more than once go, and with them characters cut in half."""
    whole = docs.select("doc_id", "text", F.struct("*").alias("whole"))  # apart from the columns that are added
    left = repeated_passages.remove(whole, characters=True).select("whole.*", F.expr("IF(n_removed = 0, whole.text, CAST(left AS STRING))").alias("__left"))
    return with_text(left, "__left", docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where every piece of every remaining document lies in the training sequences."""
    return packing.pack_documents(docs, packing.read_tokenizer())


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
