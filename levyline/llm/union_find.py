"""Distributed union-find, using only DataFrame operations.

Each iteration hooks every root under its smallest neighbouring root and then compresses paths by
pointer jumping. The number of unfinished trees at least halves every two iterations, and edges within a
tree are dropped from later iterations.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levyline.llm.joins import join_lookup_table
from levyline.sources.scratch import materialize

_LINKS_PER_TASK = 2_000_000


def union_find(edges_df: DataFrame) -> DataFrame:
    """Given materialized edges ``(a, b)``, map each non-root ``vertex`` to its component's smallest, the ``root``."""
    n_edges = edges_df.count()
    n_partitions = max(
        edges_df.sparkSession.sparkContext.defaultParallelism,
        n_edges // _LINKS_PER_TASK,
    )
    edges_df = _canonicalize_edges(edges_df)
    forests = []
    while not edges_df.isEmpty():
        parents_df = edges_df.groupBy(F.col("b").alias("vertex")).agg(
            F.min("a").alias("root")
        )
        roots_df = _compress_paths(materialize(parents_df.coalesce(n_partitions)))
        forests.append(roots_df)
        root_edges_df = _canonicalize_edges(
            resolve_roots(
                resolve_roots(edges_df, "a", roots_df, spread="b"),
                "b",
                roots_df,
                spread="a",
            )
        )
        edges_df = materialize(root_edges_df.distinct().coalesce(n_partitions))
    if len(forests) < 2:
        return forests[0] if forests else edges_df.toDF("vertex", "root")
    return _compress_paths(reduce(DataFrame.unionByName, forests))


def resolve_roots(
    df: DataFrame, vertex_col: str, roots_df: DataFrame, spread: str
) -> DataFrame:
    """Replace each vertex in ``vertex_col`` with its root. ``spread`` is a salt column that varies within a vertex's rows."""
    joined_df = join_lookup_table(
        df,
        roots_df.selectExpr(f"vertex AS {vertex_col}", "root AS _root"),
        vertex_col,
        spread,
    )
    return joined_df.withColumn(vertex_col, F.coalesce("_root", vertex_col)).select(
        *df.columns
    )


def _canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )


def _compress_paths(parents_df: DataFrame) -> DataFrame:
    while True:
        grandparents_df = materialize(
            resolve_roots(
                parents_df.withColumn("parent", F.col("root")),
                "root",
                parents_df,
                spread="vertex",
            )
        )
        parents_df = grandparents_df.select("vertex", "root")
        if grandparents_df.filter("root != parent").isEmpty():
            return parents_df
