"""Keyed upsert of a source table into a target table.

Semantics follow a table-format MERGE with an unconditional update and an
insert of unmatched rows:

* a target row whose key equals a source key takes every column of the
  source row, even older values or NULLs;
* a source row matching no target row is inserted;
* every other target row stays; nothing is deleted;
* duplicate target rows of a matched key are all updated.

Keys compare with ``=`` by default, so a NULL key part never matches and such
source rows are inserted beside the target's.  Target rows with a NULL key part,
which may accumulate, therefore pass by the join.  The join has no keys but the
given ones, so a source just reduced by them is not shuffled again.  With
``null_safe=True`` keys compare with ``<=>``; each side then holds at most one row
per key, NULLs included.

The source must hold one row per key; :func:`strata.operators.dedup.latest_per_key`
provides that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import any_null, col, keys_equal
from strata.session import ensure_checkpoint_dir

_IN_TARGET = "__in_target"
_IN_SOURCE = "__in_source"
ACTION = "merge_action"


def require_same_columns(target_columns: list[str], source_columns: list[str]) -> None:
    """Fail unless both sides have the same column names (order may differ)."""
    extra = [c for c in source_columns if c not in target_columns]
    missing = [c for c in target_columns if c not in source_columns]
    if extra or missing:
        raise ValueError(
            f"source and target columns differ: extra in source {extra}, missing from source {missing}"
        )


def _joined(target: DataFrame, source: DataFrame, keys: list[str], null_safe: bool) -> DataFrame:
    t = target.withColumn(_IN_TARGET, F.lit(True)).alias("t")
    s = source.withColumn(_IN_SOURCE, F.lit(True)).alias("s")
    return t.join(s, keys_equal("t", "s", keys, null_safe), "full_outer")


def merge_actions(target: DataFrame, source: DataFrame, keys: list[str],
                  null_safe: bool = False) -> DataFrame:
    """Every row of the merged table with the action that produced it.

    ``merge_action`` is ``kept`` (target row, no match), ``updated`` (target
    row replaced by its source row) or ``inserted`` (new source row).
    """
    require_same_columns(target.columns, source.columns)
    source = source.select(*[col(c) for c in target.columns])
    columns = target.columns

    def project(joined: DataFrame) -> DataFrame:
        in_t = F.col(f"t.{_IN_TARGET}").isNotNull()
        in_s = F.col(f"s.{_IN_SOURCE}").isNotNull()
        action = F.when(in_t & in_s, "updated").when(in_t, "kept").otherwise("inserted")
        values = [F.when(in_s, F.col(f"s.`{c}`")).otherwise(F.col(f"t.`{c}`")).alias(c) for c in columns]
        return joined.select(*values, action.alias(ACTION))

    if null_safe:
        return project(_joined(target, source, keys, True))
    apart = target.where(any_null(keys)).withColumn(ACTION, F.lit("kept"))
    return project(_joined(target.where(~any_null(keys)), source, keys, False)).unionByName(apart)


def upsert(target: DataFrame, source: DataFrame, keys: list[str], null_safe: bool = False) -> DataFrame:
    """The target after merging ``source`` into it (see module docs)."""
    return merge_actions(target, source, keys, null_safe).drop(ACTION)


# Bounds up to which a checked source is broadcast instead of shuffling the
# target; beyond either, the full outer join above is used.
BROADCAST_SOURCE_ROWS = 1_000_000
BROADCAST_SOURCE_BYTES = 64 * 1024 * 1024


def fits_broadcast(measured: DataFrame, max_rows: int = BROADCAST_SOURCE_ROWS,
                   max_bytes: int = BROADCAST_SOURCE_BYTES) -> bool:
    """Whether a frame is small enough to broadcast, by its rows and their bytes.

    Bytes are those of the values written out as text, so neither compression
    nor the size of the folder that the rows come from misleads.  False where the
    session has switched broadcast joins off.
    """
    threshold = measured.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", "10MB")
    if threshold.strip().startswith("-1"):
        return False
    size = measured.agg(F.count(F.lit(1)).alias("rows"), F.sum(F.octet_length(F.to_json(F.struct("*")))).alias("bytes")).first()
    return size.rows <= max_rows and (size.bytes or 0) <= max_bytes


def upsert_small_source(target: DataFrame, source: DataFrame, keys: list[str],
                        null_safe: bool = False) -> DataFrame:
    """The same merge as :func:`upsert`, planned for a source of checked,
    bounded size.

    The source is broadcast, so the target is never shuffled: one map-side
    left join updates or keeps every target row, and a second map-side pass
    over the target's key columns alone finds which source keys matched; the
    rest of the source is inserted.  Call it only after measuring the source
    (see :func:`upsert_checked`).
    """
    require_same_columns(target.columns, source.columns)
    source = source.select(*[col(c) for c in target.columns])
    s = F.broadcast(source.withColumn(_IN_SOURCE, F.lit(True))).alias("s")
    joined = target.alias("t").join(s, keys_equal("t", "s", keys, null_safe), "left")
    in_s = F.col(f"s.{_IN_SOURCE}").isNotNull()
    kept_or_updated = joined.select(
        *[F.when(in_s, F.col(f"s.`{c}`")).otherwise(F.col(f"t.`{c}`")).alias(c) for c in target.columns]
    )
    source_keys = F.broadcast(source.select(*[col(k) for k in keys])).alias("s")
    matched = (target.select(*[col(k) for k in keys]).alias("t")
               .join(source_keys, keys_equal("t", "s", keys, null_safe), "left_semi").distinct())
    inserted = source.alias("s").join(matched.alias("t"), keys_equal("s", "t", keys, null_safe), "left_anti")
    return kept_or_updated.unionByName(inserted)


def upsert_checked(target: DataFrame, source: DataFrame, keys: list[str], null_safe: bool = False,
                   broadcast_rows: int = BROADCAST_SOURCE_ROWS,
                   broadcast_bytes: int = BROADCAST_SOURCE_BYTES, unreduced: DataFrame | None = None) -> DataFrame:
    """Merge, choosing the plan by the measured size of the source.

    ``unreduced`` is the table that ``source`` was reduced from; its rows are counted
    first, which for a stored table reads no values.  Beyond ``broadcast_rows`` the
    source goes straight through the shuffled full outer join (:func:`upsert`),
    computed once.  Otherwise it is checkpointed (under ``spark.checkpoint.dir``),
    measured there, and broadcast (:func:`upsert_small_source`) if it is within both bounds.
    """
    if (source if unreduced is None else unreduced).count() > broadcast_rows:
        return upsert(target, source, keys, null_safe)
    ensure_checkpoint_dir(source.sparkSession)
    source = source.checkpoint(eager=True)
    merge = upsert_small_source if fits_broadcast(source, broadcast_rows, broadcast_bytes) else upsert
    return merge(target, source, keys, null_safe)


def split_counts(target: DataFrame, source: DataFrame, keys: list[str],
                 null_safe: bool = False) -> DataFrame:
    """One row: how many target rows are kept and updated, and source rows inserted.

    Only keys matter, so both sides are counted per key in one aggregate; a key with a
    NULL part meets no other unless ``null_safe``.
    """
    sides = [df.select(*[col(k) for k in keys], F.lit(t).alias("__t"), F.lit(1 - t).alias("__s")) for df, t in ((target, 1), (source, 0))]
    per_key = sides[0].unionByName(sides[1]).groupBy(*[col(k) for k in keys]).agg(F.sum("__t").alias("__t"), F.sum("__s").alias("__s"))
    meets = (F.col("__t") > 0) & (F.col("__s") > 0) & (F.lit(True) if null_safe else ~any_null(keys))
    total = lambda amount: F.coalesce(F.sum(amount), F.lit(0))
    return per_key.agg(total(F.when(~meets, F.col("__t"))).alias("kept"), total(F.when(meets, F.col("__t"))).alias("updated"),
                       total(F.when(~meets, F.col("__s"))).alias("inserted"))


def mark_matches(source: DataFrame, target: DataFrame, keys: list[str],
                 null_safe: bool = False, flag: str = "matched") -> DataFrame:
    """Every source row once, with ``flag`` true when some target row has its key.

    Planned as an existence join, so target duplicates never repeat a source row.
    """
    op = "<=>" if null_safe else "="
    cond = " AND ".join(f"t.`{k}` {op} s.`{k}`" for k in keys)
    query = f"SELECT s.*, EXISTS (SELECT 1 FROM {{target}} t WHERE {cond}) AS `{flag}` FROM {{source}} s"
    return source.sparkSession.sql(query, source=source, target=target)
