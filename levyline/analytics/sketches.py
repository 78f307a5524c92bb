"""Approximate aggregates from fixed-size sketches, built per partition and merged without shuffling input rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levyline.functions.geography import region
from levyline.schema import MONEY_TYPE

PERCENTILES = (10, 25, 50, 75, 90, 99)
IDENTIFIERS = ("nric", "postal_code", "taxpayer_id")

# 2**14 registers take 16 KB and give a standard error of 0.8 percent.
_HLL_BITS = 14
# The KLL sketch is exact up to this many rows. Beyond that, its rank error is about 0.15 percent.
_KLL_SIZE = 2_000
# Tracking this many items keeps the count error below 0.1 percent of the total rows.
_MAX_ITEMS_TRACKED = 4_000


def taxpayer_sketches(valid: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of NRICs per run, year and region."""
    return valid.groupBy("run_no", "assessment_year", region().alias("region")).agg(
        F.expr(f"hll_sketch_agg(nric, {_HLL_BITS}) AS sketch")
    )


def estimate_distinct_taxpayers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct taxpayers by year and region, by each alone, and overall. Null marks a rolled-up column."""
    estimate = F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS taxpayers")
    grouping_sets = [["assessment_year", "region"], ["assessment_year"], ["region"]]
    group_estimates = sketches.groupingSets(
        grouping_sets, "assessment_year", "region"
    ).agg(estimate)
    # Unlike an empty grouping set, a global aggregate returns a row even for empty input.
    return group_estimates.unionByName(sketches.agg(estimate), allowMissingColumns=True)


def estimate_income_percentiles(
    mart: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate income percentiles per year and occupation. Each estimate is a value observed in its group."""
    percentiles_sql = f"array({', '.join(map(str, percentiles))})"
    quantiles_sql = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    # Sketch bigint cents because approx_percentile uses doubles, which cannot represent every amount exactly.
    sketch_sql = f"kll_sketch_agg_bigint(bigint(annual_income * 100), {_KLL_SIZE})"
    return (
        mart.groupBy("assessment_year", "occupation")
        .agg(F.expr("count(*) AS return_count"), F.expr(f"{sketch_sql} AS sketch"))
        .selectExpr(
            "*",
            f"posexplode(kll_sketch_get_quantile_bigint(sketch, array({quantiles_sql}))) AS (place, cents)",
        )
        .selectExpr(
            "assessment_year",
            "occupation",
            f"{percentiles_sql}[place] AS percentile",
            "return_count",
            f"CAST(cents * 0.01 AS {MONEY_TYPE}) AS annual_income",
        )
    )


def find_frequent_values(
    returns: DataFrame, fields: Sequence[str] = IDENTIFIERS, min_support: float = 0.01
) -> DataFrame:
    """Find all values in at least a ``min_support`` fraction of a run's records. May include slightly rarer ones."""
    threshold = 0.75 * min_support
    top_k = int(1 / threshold) + 1
    sketch_exprs = [
        F.expr(f"approx_top_k({name}, {top_k}, {_MAX_ITEMS_TRACKED}) AS {name}")
        for name in fields
    ]
    stack_args = ", ".join(f"'{name}', {name}" for name in fields)
    return (
        returns.groupBy("run_no")
        .agg(F.expr("count(*) AS total_rows"), *sketch_exprs)
        .selectExpr(
            "run_no",
            f"stack({len(fields)}, {stack_args}) AS (field, found)",
            "total_rows",
        )
        .selectExpr(
            "run_no", "field", "inline(found) AS (value, estimated_rows)", "total_rows"
        )
        .filter(f"value IS NOT NULL AND estimated_rows >= {threshold}D * total_rows")
    )
