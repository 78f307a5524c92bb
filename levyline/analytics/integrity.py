"""Warehouse integrity checks. Each returns an empty DataFrame if there are no violations."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levyline.functions.geography import region
from levyline.operators.windows import next_value, with_window

# Maps each SCD Type 2 violation to an aggregate condition over a key's versions.
_HISTORY_CHECKS = {
    "no_current": "count_if(is_current) = 0",
    "many_current": "count_if(is_current) > 1",
    "version_gap": "min(version) != 1 OR max(version) != count(*)",
    "interval_gap": "any(effective_end < next_start)",
    "overlap": "any(effective_end > next_start)",
    "negative_interval": "any(effective_end < effective_start)",
}


def find_history_violations(history: DataFrame, key: str) -> DataFrame:
    """Find inconsistent version numbers, current flags and validity intervals for each key."""
    checks_sql = ", ".join(
        f"if({condition}, '{violation}', NULL)"
        for violation, condition in _HISTORY_CHECKS.items()
    )
    return (
        with_window(
            history, [key], ["version"], next_start=next_value("effective_start")
        )
        .groupBy(key)
        .agg(F.expr(f"array({checks_sql}) AS faults"), F.expr("count(*) AS versions"))
        .selectExpr(f"{key} AS history_key", "explode(faults) AS fault", "versions")
        .filter("fault IS NOT NULL")
    )


def find_referential_violations(
    facts: DataFrame, taxpayers: DataFrame, geo: DataFrame
) -> DataFrame:
    """Find orphaned foreign keys, unreferenced dimension keys and outdated regions.

    The tables are counted per key instead of joined, so the check is not affected by key skew.
    """
    taxpayer_counts = _count_by_key(
        facts.selectExpr("taxpayer_id AS key_value", "1 AS facts"),
        taxpayers.selectExpr(
            "taxpayer_id AS key_value", "1 AS states", "int(is_current) AS current"
        ),
    )
    flagged_geo = geo.withColumn("outdated", (F.col("region") != region()).cast("int"))
    geo_counts = _count_by_key(
        taxpayers.selectExpr("geo_id AS key_value", "1 AS states"),
        flagged_geo.selectExpr("geo_id AS key_value", "1 AS places", "outdated"),
    )
    taxpayer_checks = {
        "fact_without_taxpayer": "if(states = 0, facts, 0)",
        "fact_without_current_taxpayer": "if(states > 0 AND current = 0, facts, 0)",
        "taxpayer_without_fact": "if(facts = 0, states, 0)",
    }
    geo_checks = {
        "taxpayer_without_geo": "if(places = 0, states, 0)",
        "unused_geo": "if(states = 0, places, 0)",
        "outdated_region": "outdated",
    }
    return _unpivot_violations(taxpayer_counts, taxpayer_checks).union(
        _unpivot_violations(geo_counts, geo_checks)
    )


def _count_by_key(left: DataFrame, right: DataFrame) -> DataFrame:
    combined = left.unionByName(right, allowMissingColumns=True)
    count_exprs = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in combined.columns[1:]
    ]
    return combined.groupBy("key_value").agg(*count_exprs)


def _unpivot_violations(key_counts: DataFrame, checks: Mapping[str, str]) -> DataFrame:
    stack_args = ", ".join(
        f"'{violation}', key_value, {row_count_sql}"
        for violation, row_count_sql in checks.items()
    )
    unpivoted = key_counts.selectExpr(
        f"stack({len(checks)}, {stack_args}) AS (fault, key_value, row_count)"
    )
    return unpivoted.filter("row_count > 0")
