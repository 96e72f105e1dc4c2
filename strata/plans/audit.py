"""Checking stored tables against the raw data, and rebuilding the damaged ones.

Counts can agree while rows are lost, repeated or altered, so every stored row is
compared with the row that staging and curation define for its key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.changes import compare_stored
from strata.plans import curated
from strata.plans.staging import reduce_source
from strata.plans.tables import KEYS
from strata.sources import versioned

TABLE_KEYS = KEYS | {"movie_ratings": ["movieid"], "user_tags": ["userid", "tag"]}


def curated_tables(staged: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The rows that a refresh stores in both curated tables, from the staged ones."""
    return {"movie_ratings": curated.movie_ratings(staged["movies"], staged["ratings"]), "user_tags": curated.user_tags(staged["tags"])}


def defined_tables(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The rows that a first refresh of these raw tables stores, per table."""
    staged = {t: reduce_source(df, t) for t, df in raw.items()}
    return staged | curated_tables(staged)


def audit(stored: dict[str, DataFrame], defined: dict[str, DataFrame]) -> DataFrame:
    """One row per table: stored rows, missing keys, surplus and altered rows, and whether it is damaged."""
    parts = [
        compare_stored(df, defined[t], TABLE_KEYS[t], close=("avg_rating",) if t == "movie_ratings" else ())
        .select(F.lit(t).alias("table_name"), "*") for t, df in stored.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def audit_and_repair(spark: SparkSession, raw_locations: dict[str, str], staged_root: str, curated_root: str) -> DataFrame:
    """Audit the six stored tables and rebuild those that are damaged; return the findings
    as they were before.

    A rebuilt table is a new version, so the damaged one can still be looked into.
    Undamaged tables are not touched.  Serves tables of one refresh: further ones add rows
    with a NULL key part again, which count as surplus here.
    """

    def settle(defined: dict[str, DataFrame], root: str, inputs: tuple[str, ...]) -> DataFrame:
        findings = audit({t: versioned.read_current(spark, f"{root}/{t}") for t in defined}, defined)
        rows = findings.collect()  # one per table
        for row in rows:
            if row.damaged:
                versioned.write_version(defined[row.table_name], f"{root}/{row.table_name}", inputs=inputs)
        return spark.createDataFrame(rows, findings.schema)

    reduced = {t: reduce_source(spark.read.parquet(p), t) for t, p in raw_locations.items()}
    staged = settle(reduced, staged_root, tuple(raw_locations.values()))
    # the staged tables are right now, so the curated ones are judged by them
    roots = {t: f"{staged_root}/{t}" for t in raw_locations}
    defined = curated_tables({t: versioned.read_current(spark, root) for t, root in roots.items()})
    return staged.unionByName(settle(defined, curated_root, tuple(roots.values())))
