"""Approximate aggregates with stated error, in bounded memory per group.

* distinct counts use Spark's HLL sketches (``hll_sketch_agg``), which count
  small groups exactly and larger ones in ``2 ** bits`` registers, merged after
  the shuffle; 12 bits give a standard error of about 1.6%;
* quantiles use Spark's Greenwald-Khanna summaries (``percentile_approx``):
  rank error at most ``1 / accuracy`` of the group size.

Both are partial aggregates, so a group holding a third of the rows is
summarised on every task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import col


def distinct_estimate(df: DataFrame, group: list[str], value: str, bits: int = 12,
                      alias: str = "estimate") -> DataFrame:
    """Estimated number of distinct non-null ``value`` per group."""
    return df.groupBy(*[col(g) for g in group]).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(col(value), bits)), F.lit(0)).cast("double").alias(alias)
    )


def quantiles(df: DataFrame, group: list[str], value: str, probabilities: dict[str, float],
              accuracy: int = 1_000) -> DataFrame:
    """Approximate quantiles of ``value`` per group; each result is an actual value.

    ``probabilities`` maps output column names to probabilities.
    """
    names = list(probabilities)
    summary = F.percentile_approx(col(value), [probabilities[n] for n in names], accuracy).alias("__q")
    out = df.groupBy(*[col(g) for g in group]).agg(summary)
    return out.select(*[col(g) for g in group], *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def top_by_distinct(df: DataFrame, item: str, member: str, k: int, bits: int = 12,
                    alias: str = "estimate") -> DataFrame:
    """The k items with the most distinct members, estimated; ties by item."""
    counts = distinct_estimate(df, [item], member, bits, alias)
    return counts.orderBy(F.desc(alias), F.asc_nulls_last(item)).limit(k)


def not_nan(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)
