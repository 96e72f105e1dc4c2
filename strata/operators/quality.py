"""Data-quality checks evaluated as Spark aggregates.

A suite is a named list of checks on one table.  :func:`validate` returns one
result row per check, failures included, with the counts an expectation
report carries:

* ``element_count``  all rows of the table;
* ``missing_count``  NULLs in the checked column;
* ``unexpected_count``  rows breaking the check (see each check);
* ``unexpected_percent``  100 * unexpected over all rows for a not-null check,
  over non-null rows otherwise; NULL when that denominator is 0;
* ``success``  no unexpected row (for the column-list check: names equal).

All checks of a table share one pass over it: the row-level checks ride on
the grouping of the first uniqueness check (combined map-side), so a
value that repeats across a third of the table costs no more than any other.
The column-list check reads only the schema.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.columns import col

# Check names, as expectation-style identifiers.
COLUMNS_MATCH = "expect_table_columns_to_match_ordered_list"
UNIQUE = "expect_column_values_to_be_unique"
NOT_NULL = "expect_column_values_to_not_be_null"
BETWEEN = "expect_column_values_to_be_between"

RESULT_SCHEMA = T.StructType([
    T.StructField("suite", T.StringType()),
    T.StructField("check_type", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("success", T.BooleanType()),
    T.StructField("element_count", T.LongType()),
    T.StructField("missing_count", T.LongType()),
    T.StructField("unexpected_count", T.LongType()),
    T.StructField("unexpected_percent", T.DoubleType()),
    T.StructField("observed", T.StringType()),
])
RESULT_COLUMNS = [f.name for f in RESULT_SCHEMA.fields]


@dataclass(frozen=True)
class Check:
    check_type: str
    column: str | None = None
    expected: tuple[str, ...] = ()
    low: float | None = None
    high: float | None = None


def columns_match(expected: list[str]) -> Check:
    """Column names equal ``expected`` in order and case; types are ignored."""
    return Check(COLUMNS_MATCH, expected=tuple(expected))


def unique(column: str) -> Check:
    """No non-null value repeats; every row of a repeated value is unexpected."""
    return Check(UNIQUE, column)


def not_null(column: str) -> Check:
    """No value is NULL (NaN is a value)."""
    return Check(NOT_NULL, column)


def between(column: str, low: float | None, high: float | None) -> Check:
    """Non-null values lie within inclusive bounds; NaN lies outside."""
    return Check(BETWEEN, column, low=low, high=high)


def _percent(unexpected: Column, denominator: Column) -> Column:
    return F.try_divide(unexpected.cast("double") * F.lit(100.0), denominator.cast("double"))


def _outside(check: Check) -> Column:
    c = col(check.column)
    out = F.isnan(c.cast("double"))
    if check.low is not None:
        out = out | (c < F.lit(check.low))
    if check.high is not None:
        out = out | (c > F.lit(check.high))
    return c.isNotNull() & out


def _row(suite: str, check: Check, success: Column, element: Column, missing: Column,
         unexpected: Column, percent: Column, observed: Column) -> Column:
    return F.struct(
        F.lit(suite).alias("suite"),
        F.lit(check.check_type).alias("check_type"),
        F.lit(check.column).cast("string").alias("column_name"),
        success.alias("success"),
        element.cast("bigint").alias("element_count"),
        missing.cast("bigint").alias("missing_count"),
        unexpected.cast("bigint").alias("unexpected_count"),
        percent.cast("double").alias("unexpected_percent"),
        observed.cast("string").alias("observed"),
    )


def _columns_result(df: DataFrame, suite: str, check: Check, order: int) -> DataFrame:
    actual = list(df.columns)
    row = (suite, check.check_type, None, actual == list(check.expected), None, None, None, None,
           ",".join(actual))
    return df.sparkSession.createDataFrame([row], RESULT_SCHEMA).withColumn("__order", F.lit(order))


def _row_level_aggs(checks: list[tuple[int, Check]]) -> list[Column]:
    aggs = []
    for i, chk in checks:
        aggs.append(F.count_if(col(chk.column).isNull()).alias(f"__missing{i}"))
        if chk.check_type == BETWEEN:
            aggs.append(F.count_if(_outside(chk)).alias(f"__unexpected{i}"))
    return aggs


def _row_level_rows(suite: str, checks: list[tuple[int, Check]]) -> list[Column]:
    """Result structs of not-null and between checks from a stats row holding
    ``__rows``, ``__missing<i>`` and ``__unexpected<i>``."""
    rows = []
    for i, chk in checks:
        element = F.col("__rows")
        missing = F.col(f"__missing{i}")
        if chk.check_type == NOT_NULL:
            unexpected, denominator = missing, element
        else:
            unexpected, denominator = F.col(f"__unexpected{i}"), element - missing
        rows.append(F.struct(
            _row(suite, chk, unexpected == 0, element, missing, unexpected,
                 _percent(unexpected, denominator), F.lit(None)).alias("r"),
            F.lit(i).alias("o"),
        ))
    return rows


def _explode(stats: DataFrame, rows: list[Column]) -> DataFrame:
    return stats.select(F.inline(F.array(*rows))).select("r.*", F.col("o").alias("__order"))


def _row_level_results(df: DataFrame, suite: str, checks: list[tuple[int, Check]]) -> DataFrame:
    """Not-null and between checks, all from one aggregate pass."""
    stats = df.agg(F.count(F.lit(1)).alias("__rows"), *_row_level_aggs(checks))
    return _explode(stats, _row_level_rows(suite, checks))


def _grouped_results(df: DataFrame, suite: str, unique_check: tuple[int, Check],
                     row_level: list[tuple[int, Check]]) -> DataFrame:
    """A uniqueness check, plus any row-level checks riding on the same pass.

    Rows are grouped by the checked column (combined map-side); each group
    carries its row count and its partial counts for the row-level checks,
    which sum to the table totals.  One scan of the table serves them all.
    """
    order, chk = unique_check
    c = chk.column
    per_value = df.groupBy(col(c)).agg(F.count(F.lit(1)).alias("__n"), *_row_level_aggs(row_level))
    sums = [F.coalesce(F.sum(f"__missing{i}"), F.lit(0)).alias(f"__missing{i}") for i, _ in row_level]
    sums += [F.coalesce(F.sum(f"__unexpected{i}"), F.lit(0)).alias(f"__unexpected{i}")
             for i, k in row_level if k.check_type == BETWEEN]
    stats = per_value.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).alias("__rows"),
        F.coalesce(F.sum(F.when(col(c).isNull(), F.col("__n"))), F.lit(0)).alias("__key_missing"),
        F.coalesce(F.sum(F.when(col(c).isNotNull() & (F.col("__n") > 1), F.col("__n"))), F.lit(0))
        .alias("__key_unexpected"),
        *sums,
    )
    u, e, m = F.col("__key_unexpected"), F.col("__rows"), F.col("__key_missing")
    unique_row = F.struct(_row(suite, chk, u == 0, e, m, u, _percent(u, e - m), F.lit(None)).alias("r"),
                          F.lit(order).alias("o"))
    return _explode(stats, [unique_row] + _row_level_rows(suite, row_level))


def validate(df: DataFrame, suite: str, checks: list[Check]) -> DataFrame:
    """One result row per check of ``suite`` on ``df``, in declaration order.

    The table is read once per uniqueness check (the first also carries the
    row-level checks), or once in all when there is none.
    """
    parts: list[DataFrame] = []
    uniques: list[tuple[int, Check]] = []
    row_level: list[tuple[int, Check]] = []
    for i, chk in enumerate(checks):
        if chk.check_type == COLUMNS_MATCH:
            parts.append(_columns_result(df, suite, chk, i))
        elif chk.check_type == UNIQUE:
            uniques.append((i, chk))
        elif chk.check_type in (NOT_NULL, BETWEEN):
            row_level.append((i, chk))
        else:
            raise ValueError(f"unknown check {chk.check_type}")
    if uniques:
        parts.append(_grouped_results(df, suite, uniques[0], row_level))
        parts.extend(_grouped_results(df, suite, u, []) for u in uniques[1:])
    elif row_level:
        parts.append(_row_level_results(df, suite, row_level))
    return reduce(DataFrame.unionByName, parts)


def validate_all(suites: list[tuple[DataFrame, str, list[Check]]]) -> DataFrame:
    """Results of several suites, each evaluated in full, in the given order."""
    parts = []
    for rank, (df, suite, checks) in enumerate(suites):
        parts.append(validate(df, suite, checks).withColumn("__suite_order", F.lit(rank)))
    out = reduce(DataFrame.unionByName, parts)
    return out.orderBy("__suite_order", "__order").select(*RESULT_COLUMNS)


def verdict(results: DataFrame, overall: str = "all") -> DataFrame:
    """Pass or fail per suite and over all suites, with the failed-check count."""
    failed = F.count_if(~F.col("success")).alias("failed_checks")
    ok = F.coalesce(F.bool_and("success"), F.lit(True)).alias("success")
    per_suite = results.groupBy(F.col("suite").alias("scope")).agg(ok, failed)
    everything = results.agg(ok, failed).select(F.lit(overall).alias("scope"), "success", "failed_checks")
    return per_suite.unionByName(everything)


def label_results(results: DataFrame, stage: str, run_id: str) -> DataFrame:
    """Results with the stage label and run id in front, as stored in a report."""
    return results.select(F.lit(stage).alias("stage"), F.lit(run_id).alias("run_id"), *RESULT_COLUMNS)


def append_report(labelled: DataFrame, report_path: str) -> None:
    """Append labelled results to the report table; earlier rows are never touched.

    A run adds one row per check, so it is written as a single file rather
    than one small file per partition.
    """
    labelled.coalesce(1).write.mode("append").parquet(report_path)


class QualityError(RuntimeError):
    """Raised by strict validation when any check fails."""
