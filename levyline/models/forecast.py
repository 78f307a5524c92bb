"""Forecast of next season's weekly tax collections per region.

A season is the calendar year in which returns are filed. The forecast is the product of four factors,
each estimated separately from earlier seasons: the total return count, each region's share, the
weekly filing distribution, and the payment per return. All seasons are used, weighted by size and recency.
Shares are based on counts and the payment on a median over seasons, so that a few amounts inflated
100x cannot distort the forecast.

Only ``build_weekly_history`` reads individual returns. Later steps use one row per season, region and week.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levyline.functions.geography import UNKNOWN_REGION, region
from levyline.functions.keys import return_key
from levyline.functions.money import ratio
from levyline.operators.skew import latest
from levyline.sources.scratch import materialize

WEEKS = 53
GROWTH_LIMITS = (0.8, 1.25)
# Exponential decay per season, for the weekly shares and the return count respectively.
_DECAY_FACTOR = 0.6
_LEVEL_DECAY_FACTOR = 0.2
# Return counts at which regional and national estimates get equal weight, for timing and payments respectively.
_SHRINKAGE_RETURNS = 2_000
_SHRINKAGE_PAYMENTS = 20_000
_Z_80_PERCENT = 1.2816


def build_weekly_history(
    mart: DataFrame, valid_df: DataFrame, today: date
) -> DataFrame:
    """Aggregate existing and incoming returns into counts and tax paid per season, region and week.

    Each return is counted once, in the week of its latest filing. A filing date on or after ``today`` is
    treated as a typo: the return gets a null season and week, and only informs the payment per return.
    """
    common_columns = ("return_key", "assessment_year", "filing_date", "tax_paid")
    existing = mart.selectExpr(
        *common_columns,
        f"coalesce(region, '{UNKNOWN_REGION}') AS region",
        "false AS delivered",
        "version AS place",
    )
    incoming = valid_df.withColumns(
        {"return_key": return_key(), "region": region()}
    ).selectExpr(*common_columns, "region", "true AS delivered", "record_id AS place")
    return materialize(
        latest(
            existing.union(incoming),
            ["return_key"],
            "filing_date",
            "delivered",
            "place",
        )
        .withColumn(
            "filed", F.expr(f"if(filing_date < DATE'{today}', filing_date, NULL)")
        )
        .groupBy(
            F.expr("year(filed) AS season"),
            "region",
            F.expr("int((dayofyear(filed) + 6) div 7) AS week"),
        )
        .agg(
            F.expr("count(*) AS returns"),
            F.expr("double(coalesce(sum(tax_paid), 0)) AS paid"),
        )
    )


def forecast_next_season(
    history: DataFrame, growth_limits: tuple[float, float] = GROWTH_LIMITS
) -> DataFrame:
    """Forecast the return count and tax paid for every region and week of the next season.

    Recent growth is clamped to ``growth_limits`` and damped by half. The 80% prediction interval covers two
    sources of uncertainty: sampling noise, assuming a Poisson number of payments whose standard deviation
    equals their mean, and the volatility of weekly totals between seasons.
    """
    margin = (
        f"{_Z_80_PERCENT} * hypot(sqrt(2 * returns), coalesce(volatility, 0) * returns)"
    )
    return (
        _estimate_weekly_shares(history)
        .withColumn("outlook", _forecast_return_count(history, *growth_limits).scalar())
        .withColumn("volatility", _estimate_volatility(history).scalar())
        .join(_estimate_payment_per_return(history), "region")
        .selectExpr("*", "outlook.season", "outlook.returns * share AS returns")
        .selectExpr(
            "season",
            "region",
            "week",
            "date_add(make_date(season, 1, 1), 7 * (week - 1)) AS week_start",
            "round(returns, 2) AS forecast_returns",
            "round(returns * paid_per_return, 2) AS forecast_paid",
            f"round(greatest(returns - {margin}, 0) * paid_per_return, 2) AS paid_low",
            f"round((returns + {margin}) * paid_per_return, 2) AS paid_high",
        )
    )


def backtest(history: DataFrame) -> DataFrame:
    """Forecast the latest season from earlier seasons, and measure the error per region.

    The metric is WAPE: summed absolute weekly errors divided by actual tax paid. ``naive_error`` is the error
    of repeating the previous season, and ``covered_share`` is the fraction of weeks within the prediction
    interval. A region that first appears in the latest season gets a forecast of zero.
    """
    history_with_age = _with_season_age(history)
    actuals = history_with_age.groupBy("region", "week").agg(
        F.expr("sum(paid) FILTER (WHERE age = 0) AS actual"),
        F.expr("sum(paid) FILTER (WHERE age = 1) AS naive"),
    )
    return (
        forecast_next_season(
            materialize(history_with_age.filter("age > 0").drop("age"))
        )
        .join(actuals, ["region", "week"], "full")
        .fillna(0.0, ["actual", "naive", "forecast_paid", "paid_low", "paid_high"])
        .withColumn("season", history.agg(F.max("season")).scalar())
        .groupBy("season", "region")
        .agg(
            F.expr("round(sum(actual), 2) AS actual_paid"),
            F.expr("round(sum(forecast_paid), 2) AS forecast_paid"),
            ratio("sum(abs(forecast_paid - actual))", "sum(abs(actual))").alias(
                "forecast_error"
            ),
            ratio("sum(abs(naive - actual))", "sum(abs(actual))").alias("naive_error"),
            F.expr(
                "count_if(actual BETWEEN paid_low AND paid_high) / count(*) AS covered_share"
            ),
        )
    )


def _with_season_age(history: DataFrame) -> DataFrame:
    """Drop rows with a null season and add ``age``, the number of years before the latest season."""
    latest_season = history.agg(F.max("season")).scalar()
    return history.filter("season IS NOT NULL").withColumn(
        "age", latest_season - F.col("season")
    )


def _forecast_return_count(
    history: DataFrame, min_growth: float, max_growth: float
) -> DataFrame:
    """Return a single struct with the next season and its expected return count."""
    growth = f"least(greatest(coalesce(returns / lag(returns) OVER (ORDER BY season), 1), {min_growth}), {max_growth})"
    return (
        _with_season_age(history)
        .groupBy("season", "age")
        .agg(F.expr("sum(returns) AS returns"))
        .selectExpr(
            "*",
            f"returns * sqrt({growth}) AS expected",
            f"returns * pow({_LEVEL_DECAY_FACTOR}, age) AS weight",
        )
        .selectExpr(
            "struct(max(season) + 1 AS season, sum(weight * expected) / sum(weight) AS returns)"
        )
    )


def _estimate_weekly_shares(history: DataFrame) -> DataFrame:
    """Estimate the share of a season's returns in each region and week, weighting recent seasons most."""
    counts = (
        _with_season_age(history)
        .groupBy("region", "week")
        .agg(F.expr(f"sum(returns * pow({_DECAY_FACTOR}, age)) AS filed"))
    )
    calendar = (
        counts.select("region")
        .distinct()
        .selectExpr("region", f"explode(sequence(1, {WEEKS})) AS week")
    )
    region_sum, week_sum, total = (
        f"sum(filed) OVER ({spec})"
        for spec in ("PARTITION BY region", "PARTITION BY week", "")
    )
    week_share = f"(filed + {_SHRINKAGE_RETURNS} * {week_sum} / {total}) / ({region_sum} + {_SHRINKAGE_RETURNS})"
    return (
        calendar.join(counts, ["region", "week"], "left")
        .fillna(0.0, ["filed"])
        .selectExpr("region", "week", f"{region_sum} / {total} * {week_share} AS share")
    )


def _estimate_payment_per_return(history: DataFrame) -> DataFrame:
    """Compute each region's weighted median of seasonal mean payments, shrunk toward the national average."""
    region_stats = (
        history.groupBy("region", "season")
        .agg(
            F.expr("sum(paid) / sum(returns) AS mean"),
            F.expr("sum(returns) AS returns"),
        )
        .groupBy("region")
        .agg(
            F.expr("greatest(percentile(mean, 0.5, returns), 0) AS own"),
            F.expr("sum(returns) AS returns"),
        )
    )
    national_mean = "sum(own * returns) OVER () / sum(returns) OVER ()"
    pooled_mean = f"(own * returns + {national_mean} * {_SHRINKAGE_PAYMENTS}) / (returns + {_SHRINKAGE_PAYMENTS})"
    return region_stats.selectExpr("region", f"{pooled_mean} AS paid_per_return")


def _estimate_volatility(history: DataFrame) -> DataFrame:
    """Estimate a single coefficient of variation for weekly tax paid from season-over-season changes."""
    pairs = history.selectExpr(
        "paid", "lag(paid) OVER (PARTITION BY region, week ORDER BY season) AS earlier"
    )
    # For a normal distribution, the mean absolute difference of two samples is 1.13 standard deviations.
    return pairs.agg(
        ratio("sum(abs(paid - earlier)) / 1.13", "sum(abs(paid + earlier) / 2)")
    )
