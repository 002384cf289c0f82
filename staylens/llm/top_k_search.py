"""Exact top-k inner-product search by a uniform threshold over slices of the vectors.

Vectors are cut into slices of neighbouring dimensions, so a score is a sum with one term per slice.

1. Every block of vectors lists, for each query and slice, the vectors with the highest terms.  The
   exact scores of these few give a cutoff: the k-th highest cannot be lower.
2. A score that reaches the cutoff has a term of at least the cutoff's even share.  With the cutoff
   sent along with each query, every block lists all vectors with such a term.
3. Only these are scored exactly and ranked.

Equal vectors are searched for once, so a vector that fills a large part of the table costs no more
than any other.  The queries are a stated set; they meet the vectors block by block.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.graphs import checkpointed

SLICES = 2
#: Vectors and queries that meet in one task.
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 512
#: Components are scaled by this and rounded down.
SCALE = 1024

_BLOCK = ["part", "block", "query_block"]


def integer_vectors(table: DataFrame, vector: str = "embedding") -> DataFrame:
    """(vec_id, vector) with whole components; rows that hold a null or a number that is not finite go."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return (table.where("vec_id IS NOT NULL").where(F.col(vector).isNotNull()).where(F.forall(vector, finite))
            .select("vec_id", F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE)).alias("vector")))


def _product(a: str, b: str) -> Column:
    """The exact inner product; a shorter vector is filled up with zeros."""
    terms = F.zip_with(a, b, lambda x, y: F.coalesce(x * y, F.lit(0).cast("long")))
    return F.aggregate(terms, F.lit(0).cast("long"), lambda total, x: total + x)


def _parts(width: int) -> Column:
    """Slices of ``vector``, each filled up to ``width`` components."""
    part = lambda i: F.slice("vector", i * width + 1, width)
    filled = lambda i: F.concat(part(i), F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size(part(i))))
    return F.posexplode(F.array(*[filled(i) for i in range(SLICES)])).alias("part", "slice")


def _terms(queries: pd.DataFrame, vectors: pd.DataFrame) -> np.ndarray:
    a, b = (np.stack(side["slice"].to_list()).astype(np.float64) for side in (queries, vectors))
    return a @ b.T


def _highest(depth: int):
    """For each query, the vectors with the ``depth`` highest terms of a block."""
    def search(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(vectors):
            return pd.DataFrame({"query": [], "point": []}, dtype=np.int64)
        n = min(depth, len(vectors))
        best = np.argpartition(-_terms(queries, vectors), n - 1, axis=1)[:, :n]
        return pd.DataFrame({"query": np.repeat(queries["query"].to_numpy(), n),
                             "point": vectors["point"].to_numpy()[best.reshape(-1)]})
    return search


def _reaching(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
    """For each query, all vectors of a block whose term reaches the cutoff's even share."""
    if not len(queries) or not len(vectors):
        return pd.DataFrame({"query": [], "point": []}, dtype=np.int64)
    terms, share = _terms(queries, vectors), queries["cutoff"].to_numpy()[:, None] / SLICES
    # Rounding may only ever let more through: the exact scores decide.
    q, v = np.nonzero(terms >= share - 1e-9 * (np.abs(share) + np.abs(terms)))
    return pd.DataFrame({"query": queries["query"].to_numpy()[q], "point": vectors["point"].to_numpy()[v]})


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` highest scores among the other vectors.

    ``vectors`` has vec_id and a vector of whole numbers; ``queries`` (query_id) names those of them
    to search with.  Ties go to the smaller vec_id; fewer than ``k`` others are all returned.  Of
    rows that share a vec_id one is used.  Scores have to fit 64 bits.
    """
    rows = vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    # k + 1 ids of equal vectors are enough: one of them may be the query itself.
    alike = Window.partitionBy("vector").orderBy("vec_id")
    members = rows.withColumn("n", F.row_number().over(alike)).where(F.col("n") <= k + 1)
    points = members.where("n = 1").select(F.col("vec_id").alias("point"), "vector")
    points = checkpointed(points)
    members = checkpointed(members.join(points, "vector").select("point", "vec_id"))
    asked = rows.join(queries.select(F.col("query_id").alias("vec_id")).distinct(), "vec_id")
    asked = checkpointed(asked.join(points, "vector").select(F.col("vec_id").alias("query_id"), F.col("point").alias("query")))
    searched = points.join(asked.select(F.col("query").alias("point")).distinct(), "point", "left_semi")

    size = points.agg(F.count("*"), F.max(F.size("vector"))).first()
    blocks, width = -(-size[0] // BLOCK_VECTORS) or 1, -(-(size[1] or 1) // SLICES) or 1
    query_blocks = -(-searched.count() // BLOCK_QUERIES) or 1
    own = lambda n: F.pmod(F.xxhash64("point"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    placed = points.select("point", own(blocks).alias("block"), _parts(width)).withColumn("query_block", every(query_blocks))

    def listed(questions: DataFrame, search) -> DataFrame:
        dealt = questions.select(F.col("point").alias("query"), "cutoff", own(query_blocks).alias("query_block"), _parts(width))
        return (dealt.withColumn("block", every(blocks)).groupBy(*_BLOCK).cogroup(placed.groupBy(*_BLOCK))
                .applyInPandas(search, "query long, point long").distinct())

    def scored(pairs: DataFrame) -> DataFrame:
        a = searched.select(F.col("point").alias("query"), F.col("vector").alias("a"))
        b = points.select("point", F.col("vector").alias("b"))
        return pairs.join(a, "query").join(b, "point").select("query", "point", _product("a", "b").alias("score"))

    first = scored(listed(searched.withColumn("cutoff", F.lit(0.0)), _highest(k + 1)))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "point")
    cutoffs = first.withColumn("n", F.row_number().over(best)).where(F.col("n") == k + 1).select(
        F.col("query").alias("point"), F.col("score").cast("double").alias("cutoff"))
    # With k or fewer vectors besides the query's own, all of them are wanted.
    questions = searched.join(checkpointed(cutoffs), "point", "left").fillna(float("-inf"), ["cutoff"])
    found = scored(listed(questions, _reaching))
    found = found.withColumn("n", F.rank().over(Window.partitionBy("query").orderBy(F.desc("score")))).where(
        F.col("n") <= k + 1)
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asked.join(found, "query").join(members, "point").where("query_id != vec_id")
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
