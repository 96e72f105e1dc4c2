"""Connected components of a link table, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import ensure_checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every id in ``links`` (a, b).

    Alternates two steps until nothing changes: every id's larger neighbours are
    linked to its smallest neighbour, then its smaller ones are.  Each step groups
    by a map-side minimum first, and long chains halve from round to round.  A row
    of the links is one task's concern only through its own end points.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.selectExpr("CAST(greatest(a, b) AS BIGINT) AS a", "CAST(least(a, b) AS BIGINT) AS b").where("a > b").distinct().checkpoint()
    while True:
        both = edges.unionByName(edges.selectExpr("b AS a", "a AS b"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = both.where("b > a").join(least, "a").selectExpr("b AS a", "m AS b")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").selectExpr("explode(array(struct(a AS a, m AS b), struct(b AS a, m AS b))) AS e").select("e.*")
        after = small.where("a > b").distinct().checkpoint()
        if after.count() == edges.count() and after.exceptAll(edges).isEmpty():
            break
        edges = after
    roots = edges.select(F.col("b").alias("id")).distinct()
    return edges.selectExpr("a AS id", "b AS component").unionByName(roots.selectExpr("id", "id AS component"))
