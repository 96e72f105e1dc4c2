"""Small relational building blocks shared by the jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import col


def parse_keys(keys: str | list[str]) -> list[str]:
    """Key columns from a list or a comma-separated string ("userid, movieid")."""
    if isinstance(keys, str):
        keys = keys.split(",")
    parsed = [k.strip() for k in keys if k.strip()]
    if not parsed:
        raise ValueError("no key columns given")
    return parsed


def top_k(df: DataFrame, by: list[Column], k: int) -> DataFrame:
    """The first k rows in the given order.

    ``orderBy`` directly followed by ``limit`` plans as
    ``TakeOrderedAndProject``: every task keeps only its k best rows, so the
    table is never sorted or gathered whole.
    """
    return df.orderBy(*by).limit(k)


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Concatenate by position keeping duplicates; the first frame names the columns."""
    if not frames:
        raise ValueError("nothing to union")
    return reduce(DataFrame.union, frames)


def labelled_count(df: DataFrame, label: str, name_column: str = "table_name",
                   count_column: str = "row_count") -> DataFrame:
    """One row: a constant label and the table's row count (0 when empty)."""
    return df.agg(F.count(F.lit(1)).alias(count_column)).select(
        F.lit(label).alias(name_column), col(count_column)
    )
