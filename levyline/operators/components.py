"""Connected components by randomized contraction.

In each iteration, every vertex picks the lowest-hash vertex among itself and its neighbours as its parent,
and the edges are relabelled accordingly. Any graph, even one long chain, shrinks by a constant factor per
iteration, and fully contracted components need no further processing. See Bögeholz, Brand and Todor,
"In-database connected component analysis", 2020.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levyline.operators.skew import lookup_join
from levyline.sources.scratch import materialize, materialize_if_expensive


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, label each non-isolated ``vertex`` with a ``component``, the id of one member."""
    contractions = []
    edges = _normalize_edges(edges)
    while not edges.isEmpty():
        parents = _choose_parents(edges, seed=len(contractions))
        contractions.append(parents)
        edges = _normalize_edges(
            _relabel_vertices(
                _relabel_vertices(edges, "a", parents, "b"), "b", parents, "a"
            )
        )

    labels = contractions.pop() if contractions else edges.toDF("vertex", "component")
    for parents in reversed(contractions):
        labels = materialize_if_expensive(
            _relabel_vertices(parents, "component", labels, "vertex")
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(canonical_edges.distinct())


def _choose_parents(edges: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = ", ".join(
        f"struct(xxhash64({seed}, {column}) AS lot, {column} AS name)"
        for column in "ab"
    )
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS vertex", f"least({hashed_endpoints}) AS offer"
    )
    return materialize(
        candidates.groupBy("vertex").agg(F.expr("min(offer).name AS component"))
    )


def _relabel_vertices(
    df: DataFrame, column: str, labels: DataFrame, salt_column: str
) -> DataFrame:
    """Replace each vertex in ``column`` with its label, leaving unlabelled vertices unchanged."""
    label_lookup = labels.selectExpr(f"vertex AS {column}", "component AS _label")
    joined = lookup_join(df, label_lookup, [column], [salt_column])
    return joined.withColumn(column, F.coalesce("_label", column)).selectExpr(
        *df.columns
    )
