"""Connected components of a link table, by rounds of star contractions in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.session import materialise, scratch_path


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest reachable id) of each id in ``links`` (columns ``a``, ``b``).

    Each round hangs every id's larger neighbours, then its smaller ones, on its smallest neighbour.
    The rounds needed grow with the logarithm of the longest chain. Each is written to the shared
    folder, so lineage stays short and a lost executor costs no earlier round. Links with a null end
    are ignored; a link from an id to itself makes it a component.
    """
    spark = links.sparkSession
    ends = links.where("a IS NOT NULL AND b IS NOT NULL")
    edges = ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        edges = materialise(edges, scratch_path(spark, "component-links"))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        centre = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(centre, "a").where("b >= a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        centre = large.groupBy("a").agg(F.min("b").alias("m"))
        hung = large.join(centre, "a")
        edges = hung.select("a", F.col("m").alias("b")).unionByName(
            hung.where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component"))).groupBy("id").agg(F.min("component").alias("component"))
