"""Plausible income ranges, computed by iterative sigma clipping of log incomes."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levyline.operators.skew import lookup_join
from levyline.sources.scratch import materialize

# Bounds are inclusive. The tolerance stops floating-point error from clipping an income exactly on a bound.
_BOUND_TOLERANCE = 1e-12


def compute_income_bounds(
    mart: DataFrame, group_by: str = "occupation", num_stddevs: float = 3.0
) -> DataFrame:
    """Compute each group's income bounds by repeatedly removing outliers until none remain.

    All groups are clipped together. Incomes are materialized once; each iteration only narrows the
    bounds, and converged groups are excluded from later iterations.
    """
    # Wrap the group key in a struct to make the join null-safe.
    incomes = materialize(
        mart.filter("annual_income > 0").selectExpr(
            f"struct({group_by}) AS grp", "ln(annual_income) AS x"
        )
    )
    remaining = incomes.selectExpr(
        "*", "double('-inf') AS low", "double('inf') AS high", "0L AS size"
    )
    converged = []
    while True:
        group_stats = materialize(_compute_clipping_bounds(remaining, num_stddevs))
        converged.append(
            group_stats.filter("is_settled").withColumn("rounds", F.lit(len(converged)))
        )
        active_bounds = group_stats.filter("NOT is_settled").select(
            "grp", "low", "high", "size"
        )
        if active_bounds.isEmpty():
            break
        remaining = lookup_join(incomes, active_bounds, ["grp"], spread=["x"]).filter(
            "x BETWEEN low AND high"
        )
    return reduce(DataFrame.union, converged).selectExpr(
        "grp.*",
        "kept AS kept_returns",
        "size - kept AS outliers",
        "rounds",
        "exp(mean - reach) AS lower_bound",
        "exp(mean + reach) AS upper_bound",
    )


def _compute_clipping_bounds(remaining: DataFrame, num_stddevs: float) -> DataFrame:
    """Compute each group's statistics and its narrowed bounds for the next iteration."""
    low = f"mean - reach - {_BOUND_TOLERANCE}D"
    high = f"mean + reach + {_BOUND_TOLERANCE}D"
    return (
        remaining.groupBy("grp", "low", "high", "size")
        .agg(
            F.expr("count(*) AS kept"),
            F.expr("avg(x) AS mean"),
            F.expr(f"{num_stddevs}D * stddev_pop(x) AS reach"),
            F.expr("min(x) AS lowest"),
            F.expr("max(x) AS highest"),
        )
        .selectExpr(
            "grp",
            "kept",
            "mean",
            "reach",
            "greatest(size, kept) AS size",
            f"greatest(low, {low}) AS low",
            f"least(high, {high}) AS high",
            f"lowest = highest OR (lowest >= {low} AND highest <= {high}) AS is_settled",
        )
    )
