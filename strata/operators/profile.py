"""Column profiles and repetition measures of whole tables.

Distinct counts group by value, so they combine map-side: a value repeated
across a third of the table reaches its reducer as one partial row per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import col


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows, NULLs and exact distinct non-null values.

    Text compares exactly, every NaN is one value (grouping normalises NaN)
    and timestamps compare to the microsecond.  Each column is grouped on its own,
    reading only itself, so a task never holds the values of several columns.
    """
    def profiled(i: int, c: str) -> DataFrame:
        values = df.select(col(c).alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("n"))
        total = lambda n: F.coalesce(F.sum(n), F.lit(0))
        return values.agg(
            total("n").alias("row_count"), total(F.when(F.col("value").isNull(), F.col("n"))).alias("null_count"),
            F.count("value").alias("distinct_count"),
        ).select(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"), "*", F.lit(i).alias("ordinal"))

    return reduce(DataFrame.unionByName, [profiled(i, c) for i, c in enumerate(df.columns)])


def approx_column_profile(df: DataFrame, table_name: str, rsd: float = 0.02) -> DataFrame:
    """Per column: exact rows and NULLs, HyperLogLog++ estimate of distinct
    non-null values with relative standard deviation ``rsd``.

    The estimate keeps a fixed-size sketch per column per task, so memory does
    not grow with the number of distinct values and there is no shuffle of
    values at all: only the sketches meet.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count_if(col(c).isNull()).alias(f"__nulls{i}"))
        aggs.append(F.approx_count_distinct(col(c), rsd).alias(f"__distinct{i}"))
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"__nulls{i}").alias("null_count"),
            F.col(f"__distinct{i}").cast("double").alias("distinct_estimate"),
            F.lit(i).alias("ordinal"),
        )
        for i, c in enumerate(df.columns)
    ]
    return df.agg(*aggs).select(F.col("__rows").alias("row_count"), F.inline(F.array(*rows))).select(
        F.lit(table_name).alias("table_name"), "column_name", "row_count", "null_count", "distinct_estimate", "ordinal"
    )


def profiles(tables: dict[str, DataFrame], approximate: bool = False) -> DataFrame:
    """Profiles of several tables, one row per (table, column) in column order."""
    build = approx_column_profile if approximate else column_profile
    parts = [build(df, name).withColumn("__t", F.lit(i)) for i, (name, df) in enumerate(tables.items())]
    return reduce(DataFrame.unionByName, parts).orderBy("__t", "ordinal").drop("__t", "ordinal")


def repetition(df: DataFrame, table_name: str, keys: list[str], run_column: str = "loaded_at") -> DataFrame:
    """How much a table repeats itself.

    * ``rows``            all rows;
    * ``repeated_rows``   rows minus distinct rows over all columns;
    * ``rerun_copies``    rows minus distinct rows over all columns but ``run_column``;
    * ``conflicting_keys`` key values with two or more distinct rows over the
      columns other than ``run_column``.

    NULL equals NULL and NaN equals NaN, as in grouping.  Three groupings
    refine each other (all columns, all but the run column, the key), each
    combined map-side and each carrying the counts of the one before, so one
    chain of aggregates yields every measure.
    """
    content = [c for c in df.columns if c != run_column]
    whole = df.groupBy(*[col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("__n"))
    versions = whole.groupBy(*[col(c) for c in content]).agg(
        F.sum("__n").alias("__n"), F.count(F.lit(1)).alias("__whole")
    )
    per_key = versions.groupBy(*[col(k) for k in keys]).agg(
        F.sum("__n").alias("__n"), F.sum("__whole").alias("__whole"), F.count(F.lit(1)).alias("__versions")
    )
    totals = per_key.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum("__whole"), F.lit(0)).alias("whole"),
        F.coalesce(F.sum("__versions"), F.lit(0)).alias("versions"),
        F.count_if(F.col("__versions") >= 2).alias("conflicting_keys"),
    )
    return totals.select(
        F.lit(table_name).alias("table_name"),
        F.col("rows").cast("bigint").alias("rows"),
        (F.col("rows") - F.col("whole")).cast("bigint").alias("repeated_rows"),
        (F.col("rows") - F.col("versions")).cast("bigint").alias("rerun_copies"),
        F.col("conflicting_keys").cast("bigint").alias("conflicting_keys"),
    )
