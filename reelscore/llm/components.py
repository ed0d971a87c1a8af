"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscore.storage import new_work_dir, save_table


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component): the smallest node that each linked node can reach.

    Every round hangs the neighbours of a node on its smallest neighbour, so
    distances shrink geometrically.  Minima are combined before the shuffle
    and the joins are plain equi-joins, so a node with very many links is
    split over tasks.  Each round is stored in the shared checkpoint folder.
    """
    spark = links.sparkSession
    node, other = F.greatest(a, b).alias("node"), F.least(a, b).alias("parent")
    edges = save_table(links.where(F.col(a) != F.col(b)).select(node, other).distinct(), new_work_dir(spark, "components"))
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
        smallest = both.groupBy("node").agg(F.min("parent").alias("low"))
        smallest = smallest.select("node", F.least("node", "low").alias("low"))
        hung = both.join(smallest, "node").select(F.col("parent").alias("node"), F.col("low").alias("parent"))
        hung = hung.unionAll(smallest.select("node", F.col("low").alias("parent"))).where("node > parent").distinct()
        edges = save_table(hung, new_work_dir(spark, "components"))
        # In a star forest every node has one parent, and no parent has one.
        now = edges.agg(F.count("*"), F.count_distinct("node"), F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select("parent").distinct()
    return edges.select("node", F.col("parent").alias("component")).unionAll(roots.select("parent", "parent"))
