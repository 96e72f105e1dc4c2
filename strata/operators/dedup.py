"""Keyed deduplication: keep the greatest row of every key.

The survivor is chosen with one grouped ``max`` over a struct of the order
columns followed by the remaining columns.  Struct comparison is field by
field with NULL below every value and NaN above every number, which is the
order the staging rules ask for, and the trailing columns make the choice
total, so the result never depends on input order or partitioning.

Being an aggregate, it is combined map-side before the shuffle: a key that
holds a third of the table reaches its reducer as one row per map task, not
as a third of the table.  NULL key parts group together, as in ``GROUP BY``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.columns import col

_BEST = "__best"


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per distinct key value: the greatest by ``order`` (descending,
    NULL lowest, NaN highest), ties broken by the other columns."""
    if not keys:
        raise ValueError("at least one key column is required")
    missing = [c for c in keys + order if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns {missing}")
    maps = {f.name for f in df.schema.fields if isinstance(f.dataType, T.MapType)}
    rest = [c for c in df.columns if c not in keys and c not in order and c not in maps]
    ranked = F.struct(*[col(c).alias(c) for c in order + rest])
    aggs = [F.max(ranked).alias(_BEST)]
    # Maps have no ordering; they travel with the row that wins on the rest.
    aggs += [F.max_by(col(m), ranked).alias(m) for m in maps]
    reduced = df.groupBy(*[col(k) for k in keys]).agg(*aggs)
    return reduced.select(*[
        col(c) if c in keys or c in maps else F.col(_BEST)[c].alias(c) for c in df.columns
    ])


def distinct_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Any one row per key, when no survivor order is required."""
    return df.dropDuplicates(keys)
