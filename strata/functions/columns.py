"""Column expressions shared by operators and jobs.

All of them are built-in Spark expressions that stay inside whole-stage
codegen, except :func:`fold_text`, which needs Unicode normalization that
Spark SQL lacks and runs as an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

MICROS_PER_DAY = 86_400_000_000

# The documented rating scale: half stars from 0.5 to 5.0.
HALF_STARS = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]


def col(name: str) -> Column:
    return F.col(f"`{name}`")


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def epoch_seconds_after(seconds: Column, ts: Column) -> Column:
    """True when an epoch-seconds value lies strictly after a timestamp."""
    return (seconds.cast("decimal(38,0)") * 1_000_000) > F.unix_micros(ts)


def epoch_seconds_before(seconds: Column, ts: Column) -> Column:
    """True when an epoch-seconds value lies strictly before a timestamp."""
    return (seconds.cast("decimal(38,0)") * 1_000_000) < F.unix_micros(ts)


def any_null(names: list[str]) -> Column:
    cond = F.lit(False)
    for n in names:
        cond = cond | col(n).isNull()
    return cond


def keys_equal(left: str, right: str, keys: list[str], null_safe: bool) -> Column:
    """Join condition between two aliased frames on every key column."""
    cond = None
    for k in keys:
        lc, rc = F.col(f"{left}.`{k}`"), F.col(f"{right}.`{k}`")
        part = lc.eqNullSafe(rc) if null_safe else (lc == rc)
        cond = part if cond is None else cond & part
    return cond


def round_half_up_2(mean: Column) -> Column:
    """Round a mean to two places, halves away from zero; NaN stays NaN.

    The double is first fixed to 14 decimal places so binary noise such as
    4.12499999999999 for an exact 4.125 cannot push a tie the wrong way.
    """
    return F.when(F.isnan(mean), F.lit(float("nan"))).otherwise(
        F.round(mean.cast("decimal(38,14)"), 2).cast("double")
    )


def fold_text(text: Column) -> Column:
    """Folded form of free text: Unicode NFC, surrounding white space removed,
    then lower-cased by the Unicode default case mapping.

    Spark SQL has no Unicode normalization, so this runs as an Arrow-batched
    pandas UDF.  The function is defined locally so it is shipped by value and
    executors need nothing but pandas.
    """

    def fold(texts: pd.Series) -> pd.Series:
        import unicodedata

        return texts.map(lambda s: unicodedata.normalize("NFC", s).strip().lower(), na_action="ignore")

    return pandas_udf(fold, T.StringType())(text)
