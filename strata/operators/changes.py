"""States of a keyed table: what changed, what held when, what a snapshot still
holds, and whether a stored table is what it should be."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.columns import any_null, col, keys_equal


def changed_rows(before: DataFrame, after: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """One row per key that only one state has, or whose ``values`` differ.

    ``change`` is ``inserted``, ``updated`` or ``removed``; ``old_<value>`` and
    ``new_<value>`` hold each state's values.  A NULL key part counts as a value, and
    NULL equals NULL and NaN equals NaN.  Should a state hold a key more than once (as
    staged tables do for NULL key parts), its greatest row counts.

    Both states go through one aggregate, combined before its shuffle, so no key is
    matched against others and a common NULL key is no burden.
    """
    row = F.struct(*[col(v) for v in values])

    def side(state: DataFrame, name: str) -> DataFrame:
        return state.select(*[col(k) for k in keys], *[(row if name == n else F.lit(None)).alias(n) for n in ("old", "new")])

    states = side(before, "old").unionByName(side(after, "new"))
    both = states.groupBy(*[col(k) for k in keys]).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    change = F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "removed").otherwise("updated")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        *[col(k) for k in keys], change.alias("change"),
        *[F.col(side)[v].alias(f"{side}_{v}") for v in values for side in ("old", "new")],
    )


def keep_present(table: DataFrame, snapshot: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of ``table`` whose key occurs in ``snapshot``, NULL equal to NULL.

    The snapshot is reduced to its distinct keys first, so how often it repeats one
    costs nothing.
    """
    held = snapshot.select(*[col(k) for k in keys]).distinct()
    return table.alias("t").join(held.alias("s"), keys_equal("t", "s", keys, null_safe=True), "left_semi")


def periods(states: DataFrame, keys: list[str], values: list[str], date: str) -> DataFrame:
    """From one state per key and run to one row per key and period in which it held.

    A state that equals the one before (NULL equal to NULL) continues its period; runs
    that lack a key change nothing.  Adds ``valid_from`` (the run that brought the state),
    ``valid_to`` (the run that replaced it, NULL while it holds) and ``is_current``.
    """
    in_time = Window.partitionBy(*[col(k) for k in keys]).orderBy(col(date))
    row = F.struct(*[col(v) for v in values])
    begun = states.withColumn("__before", F.lag(row).over(in_time)).where(~row.eqNullSafe(F.col("__before")))
    return begun.select(*[col(c) for c in keys + values], col(date).alias("valid_from"),
                        F.lead(col(date)).over(in_time).alias("valid_to")).withColumn("is_current", F.col("valid_to").isNull())


def extend_periods(history: DataFrame, states: DataFrame, keys: list[str], values: list[str], date: Column) -> DataFrame:
    """The history of :func:`periods` after a later run, which brings one state per key.

    Keys must not be NULL.  Periods that ended stay as they are.
    """
    now = history.where("is_current").select(*[col(k) for k in keys], F.struct(*[col(v) for v in values]).alias("__now"))
    brought = (states.select(*keys, *values).join(now, keys, "left")
               .where(~F.struct(*[col(v) for v in values]).eqNullSafe(F.col("__now"))).drop("__now"))
    replaced = history.join(brought.select(*keys, F.lit(True).alias("__replaced")), keys, "left")
    ends = F.col("is_current") & F.col("__replaced").isNotNull()
    closed = replaced.withColumn("valid_to", F.when(ends, date).otherwise(F.col("valid_to"))).withColumn("is_current", F.col("valid_to").isNull())
    begun = brought.withColumns({"valid_from": date, "valid_to": F.lit(None).cast("date"), "is_current": F.lit(True)})
    return closed.select(*history.columns).unionByName(begun)


def compare_stored(stored: DataFrame, defined: DataFrame, keys: list[str], close: tuple[str, ...] = ()) -> DataFrame:
    """One row on how a stored table departs from the rows that define it.

    ``defined`` holds one row per key, NULL counting as a value.  ``missing_keys`` have
    no stored row; ``surplus_rows`` are stored beyond one row per defined key;
    ``altered_rows`` have a defined key but other values.  Columns named in ``close`` may
    differ by a relative 1e-9, as means do with the order of their sums.

    Rows without a NULL key part join on the plain keys, so a ``defined`` that was just
    reduced by them is not shuffled again, neither to join nor to count per key.
    """
    def same(c: str) -> Column:
        s, d = F.col(f"s.`{c}`"), F.col(f"d.`{c}`")
        return s.eqNullSafe(d) | F.coalesce(F.abs(s - d) <= 1e-9 * F.abs(d), F.lit(False)) if c in close else s.eqNullSafe(d)

    equal = reduce(Column.__and__, [same(c) for c in defined.columns if c not in keys], F.lit(True))

    def held(part: Column, null_safe: bool) -> DataFrame:
        """Defined keys with and without stored rows, and altered rows, among this part of both tables."""
        both = defined.where(part).alias("d").join(
            stored.where(part).withColumn("__stored", F.lit(1)).alias("s"), keys_equal("d", "s", keys, null_safe), "left")
        per_key = both.groupBy(*[F.col(f"d.`{k}`") for k in keys]).agg(
            F.count("__stored").alias("rows"), F.count_if(F.col("__stored").isNotNull() & ~equal).alias("altered"))
        return per_key.agg(F.lit(0).cast("long").alias("stored"), F.count_if(F.col("rows") > 0).alias("held"),
                           F.count_if(F.col("rows") == 0).alias("missing"), F.coalesce(F.sum("altered"), F.lit(0)).alias("altered"))

    none = F.lit(0).cast("long")
    total = stored.agg(F.count(F.lit(1)).alias("stored"), none.alias("held"), none.alias("missing"), none.alias("altered"))
    parts = total.unionByName(held(~any_null(keys), False)).unionByName(held(any_null(keys), True))
    return parts.agg(
        F.sum("stored").alias("stored_rows"), F.sum("missing").alias("missing_keys"),
        (F.sum("stored") - F.sum("held")).alias("surplus_rows"), F.sum("altered").alias("altered_rows"),
    ).withColumn("damaged", F.expr("missing_keys <> 0 OR surplus_rows <> 0 OR altered_rows <> 0"))
