"""Connected components of a large graph, and cutting the lineage of what is used again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def checkpointed(df: DataFrame) -> DataFrame:
    """``df``, computed once and stored in the checkpoint folder that all executors share.

    The folder is the one the session names in ``spark.checkpoint.dir``; only a session without
    that setting gets one, inside its warehouse.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", f"{warehouse}/checkpoints"))
    return df.checkpoint()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node in ``edges`` (a, b); a component is named by its least node.

    Edges are turned again and again into stars around the least neighbour, first of larger, then
    of smaller neighbours, until nothing changes; that takes few rounds even for long chains.
    Neighbours are only ever reduced to their least, never gathered, so a node may have any number.
    """
    stars = checkpointed(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .where("a > b").distinct())
    seen = None
    while (now := stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()) != seen:
        seen = now
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a > b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b"))
        )).alias("edge")).select("edge.*").where("a > b").distinct()
        stars = checkpointed(small)
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select("b", "b").distinct())
