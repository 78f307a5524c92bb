"""Taxpayer segmentation by income, reliefs and dependents."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levyline.models.training import training_set
from levyline.operators.skew import latest
from levyline.session import run_in_parallel
from levyline.sources.scratch import materialize

DEFAULT_NUM_SEGMENTS = 6
_FEATURES = {
    "income": "ln(annual_income)",
    "reliefs": "double(total_reliefs) / double(annual_income)",
    "dependents": "double(coalesce(number_of_dependents, 0))",
}
# A poor initialization can waste a cluster on a few outliers, so fit once per seed and keep the best model.
_SEEDS = (1, 2, 3)


def segment_taxpayers(
    mart: DataFrame, num_segments: int = DEFAULT_NUM_SEGMENTS
) -> DataFrame:
    """Cluster taxpayers by their latest return, with k-means on standardized features.

    Segments are numbered in ascending order of income. ``distance`` is the Euclidean distance from
    a taxpayer to their segment's centroid.
    """
    latest_returns = latest(
        mart, ["taxpayer_id"], "assessment_year", "version", "return_key"
    )
    features_df = latest_returns.filter("annual_income > 0").selectExpr(
        "taxpayer_id",
        *(f"{expression} AS {name}" for name, expression in _FEATURES.items()),
    )
    points = _standardize_features(materialize(features_df))
    distances = ", ".join(
        _squared_distance_sql([f"{x}D" for x in center])
        for center in _fit_cluster_centers(points, num_segments)
    )
    assignments = points.selectExpr(
        "*", f"array({distances}) AS _to_centres"
    ).selectExpr(
        *points.columns,
        "int(array_position(_to_centres, array_min(_to_centres))) - 1 AS segment",
    )
    centroids = assignments.groupBy("segment").agg(
        *(F.expr(f"round(avg({name}), 10) AS mean_{name}") for name in _FEATURES)
    )
    squared_distance = _squared_distance_sql([f"mean_{name}" for name in _FEATURES])
    return assignments.join(F.broadcast(centroids), "segment").selectExpr(
        "taxpayer_id", "segment", f"sqrt({squared_distance}) AS distance"
    )


def _standardize_features(df: DataFrame) -> DataFrame:
    moments = df.selectExpr(
        *(
            f"struct(avg({name}), stddev_pop({name}), min({name}) < max({name}))"
            for name in _FEATURES
        )
    ).first()
    # Round to 12 significant digits to remove floating-point noise caused by summation order.
    scaled = [
        (
            f"({name} - {mean:.12g}D) / {stddev:.12g}D AS {name}"
            if has_variance
            else f"0D AS {name}"
        )
        for name, (mean, stddev, has_variance) in zip(_FEATURES, moments, strict=True)
    ]
    return df.selectExpr("taxpayer_id", *scaled)


def _fit_cluster_centers(points: DataFrame, num_segments: int) -> list[list[float]]:
    vectors = points.select(
        "taxpayer_id", array_to_vector(F.array(*_FEATURES)).alias("features")
    )
    with training_set(vectors, ["taxpayer_id"]) as (cached, count):
        if count < 2:
            return [[0.0] * len(_FEATURES)]
        fit_tasks = [
            partial(KMeans(k=num_segments, seed=seed, tol=0.02).fit, cached)
            for seed in _SEEDS
        ]
        models = run_in_parallel(points.sparkSession, *fit_tasks)
        best_model = min(
            models, key=lambda model: round(model.summary.trainingCost / count, 6)
        )
    return sorted(center.round(6).tolist() for center in best_model.clusterCenters())


def _squared_distance_sql(point: list[str]) -> str:
    return " + ".join(
        f"pow({name} - {value}, 2)"
        for name, value in zip(_FEATURES, point, strict=True)
    )
