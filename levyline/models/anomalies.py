"""Anomaly scoring of tax returns against the taxpayer's other years and against peer groups."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levyline.functions.keys import taxpayer_key
from levyline.operators.skew import lookup_join
from levyline.operators.windows import row_number, with_window
from levyline.sources.scratch import materialize, materialize_if_expensive


@dataclass(frozen=True)
class _PeerSignal:
    """A measure to score, the column that defines its peer groups, and a floor on its standard deviation."""

    name: str
    measure: str
    peers: str
    least_deviation: float


_FLOORED_INCOME_SQL = "double(greatest(annual_income, 1000))"
_FLOORED_CHARGEABLE_INCOME_SQL = "double(greatest(chargeable_income, 1000))"
_INCOME_SIGNAL = _PeerSignal("income", f"ln({_FLOORED_INCOME_SQL})", "occupation", 0.2)
# asinh barely changes typical ratios, and keeps extreme ones from dominating the variance.
_PEER_SIGNALS = (
    _INCOME_SIGNAL,
    _PeerSignal(
        "reliefs", f"asinh(total_reliefs / {_FLOORED_INCOME_SQL})", "dependents", 0.02
    ),
    _PeerSignal(
        "tax_rate",
        f"asinh(tax_payable / {_FLOORED_CHARGEABLE_INCOME_SQL})",
        "tax_band",
        0.005,
    ),
)
# Peer group size at which group and population statistics get equal weight.
_SHRINKAGE_RETURNS = 5
_MIN_YEARLY_CHANGE = 0.15
# A year this many standard deviations from its peers gets half weight in the taxpayer's baseline.
_OUTLIER_YEAR_DEVIATIONS = 4


def rank_returns(valid_df: DataFrame, mart: DataFrame) -> DataFrame:
    """Rank every valid record by descending anomaly score, with its strongest signal as the reason.

    Each signal is a z-score, or null when there is no baseline to compare with. The anomaly score
    is the Euclidean norm of the signals.
    """
    output_columns = ("record_id", "nric", "annual_income")
    incoming = materialize(
        _extract_features(
            valid_df.withColumn("taxpayer_id", taxpayer_key()), *output_columns
        )
    )
    taxpayer_years = _aggregate_taxpayer_years(
        incoming, _extract_features(mart, "version")
    )
    peer_stats = {
        signal: _compute_peer_stats(taxpayer_years, signal) for signal in _PEER_SIGNALS
    }

    scored_years = _score_against_peers(
        taxpayer_years, peer_stats[_INCOME_SIGNAL], _INCOME_SIGNAL, "taxpayer_id"
    )
    scored = _score_against_history(incoming, scored_years)
    for signal, stats in peer_stats.items():
        scored = _score_against_peers(scored, stats, signal, "record_id")

    signal_columns = [
        "income_vs_own_years",
        *(f"{signal.name}_vs_peers" for signal in _PEER_SIGNALS),
    ]
    sum_of_squares = " + ".join(
        f"coalesce(pow({name}, 2), 0)" for name in signal_columns
    )
    magnitudes = ", ".join(
        f"struct(abs({name}) AS size, '{name}' AS name)" for name in signal_columns
    )
    cases = scored.selectExpr(
        *output_columns,
        "assessment_year",
        f"round(sqrt({sum_of_squares}), 3) AS score",
        f"greatest({magnitudes}).name AS reason",
        *signal_columns,
    )
    with_sort_key = materialize_if_expensive(cases).selectExpr("*", "-score AS _order")
    ranked = with_window(with_sort_key, [], ["_order", "record_id"], rank=row_number())
    return ranked.selectExpr("rank", *cases.columns)


def _extract_features(returns: DataFrame, *passthrough_columns: str) -> DataFrame:
    return returns.selectExpr(
        "taxpayer_id",
        "assessment_year",
        "filing_date",
        *passthrough_columns,
        "xxhash64(occupation) AS occupation",
        "least(greatest(coalesce(number_of_dependents, 0), 0), 5) AS dependents",
        f"xxhash64(coalesce(cpf_contribution > 0, false), floor(4 * log2({_FLOORED_CHARGEABLE_INCOME_SQL}))) AS tax_band",
        *(f"{signal.measure} AS {signal.name}" for signal in _PEER_SIGNALS),
    )


def _aggregate_taxpayer_years(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the latest filing per taxpayer and year, with the variance of log income over that year's filings.

    Resubmitted filings are deduplicated to their first occurrence, so they do not affect the result.
    """
    feature_columns = [
        name for signal in _PEER_SIGNALS for name in (signal.name, signal.peers)
    ]
    return materialize(
        incoming.unionByName(existing, allowMissingColumns=True)
        .groupBy("taxpayer_id", "assessment_year", "filing_date", *feature_columns)
        .agg(F.expr("min(record_id) AS record_id"), F.expr("min(version) AS version"))
        .groupBy("taxpayer_id", "assessment_year")
        .agg(
            F.expr(
                f"max_by(struct({', '.join(feature_columns)}), struct(filing_date, record_id, version)) AS latest"
            ),
            F.expr("round(var_pop(income), 6) AS own_variance"),
        )
        .selectExpr("taxpayer_id", "assessment_year", "own_variance", "latest.*")
    )


def _compute_peer_stats(taxpayer_years: DataFrame, signal: _PeerSignal) -> DataFrame:
    """Compute each peer group's mean and standard deviation, shrinking small groups toward the population."""
    moments = f"struct(avg({signal.name}) AS mean, var_pop({signal.name}) AS variance)"
    group_weight = f"pow(n, 2) / (pow(n, 2) + {_SHRINKAGE_RETURNS**2})"
    variance = f"overall.variance + {group_weight} * (own.variance - overall.variance)"
    return materialize_if_expensive(
        taxpayer_years.groupBy(signal.peers)
        .agg(F.expr(f"count({signal.name}) AS n"), F.expr(f"{moments} AS own"))
        .withColumn("overall", taxpayer_years.selectExpr(moments).scalar())
        .selectExpr(
            signal.peers,
            f"round(overall.mean + {group_weight} * (own.mean - overall.mean), 6) AS _mean",
            f"greatest(round(sqrt({variance}), 6), {signal.least_deviation}) AS _deviation",
        )
    )


def _score_against_peers(
    df: DataFrame, peer_stats: DataFrame, signal: _PeerSignal, salt_column: str
) -> DataFrame:
    z_score = (
        f"round(({signal.name} - _mean) / _deviation, 3) AS {signal.name}_vs_peers"
    )
    return lookup_join(df, peer_stats, [signal.peers], [salt_column]).selectExpr(
        *df.columns, z_score
    )


def _score_against_history(incoming: DataFrame, taxpayer_years: DataFrame) -> DataFrame:
    """Score log income against the weighted mean of the taxpayer's other years, downweighting outlier years.

    The scale is the typical year-to-year change, inflated when filings within those other years disagree or
    the years have a low total weight. An id shared by many people therefore gives a weak signal.
    """

    def sum_other_years_sql(value: str) -> str:
        window = "PARTITION BY taxpayer_id ORDER BY assessment_year ROWS BETWEEN"
        frames = (
            "UNBOUNDED PRECEDING AND 1 PRECEDING",
            "1 FOLLOWING AND UNBOUNDED FOLLOWING",
        )
        return " + ".join(
            f"coalesce(sum(trust * {value}) OVER ({window} {frame}), 0)"
            for frame in frames
        )

    baseline = materialize_if_expensive(
        taxpayer_years.selectExpr(
            "*",
            f"1 / (1 + pow(income_vs_peers / {_OUTLIER_YEAR_DEVIATIONS}, 12)) AS trust",
        )
        .selectExpr("*", f"nullif({sum_other_years_sql('1')}, 0) AS evidence")
        .selectExpr(
            "taxpayer_id",
            "assessment_year",
            "income",
            "least(evidence, 1) AS evidence",
            f"({sum_other_years_sql('income')}) / evidence AS usual_income",
            f"({sum_other_years_sql('own_variance')}) / evidence AS own_variance",
        )
    )
    # For a normal distribution, the standard deviation is 1.25 times the mean absolute deviation.
    stddev = "round(1.25 * try_divide(sum(evidence * abs(income - usual_income)), sum(evidence)), 6)"
    yearly_change = baseline.selectExpr(
        f"greatest({stddev}, {_MIN_YEARLY_CHANGE})"
    ).scalar()
    joined = lookup_join(
        incoming,
        baseline.drop("income"),
        ["taxpayer_id", "assessment_year"],
        ["record_id"],
    )
    scale = F.sqrt((yearly_change**2 + F.col("own_variance")) / F.col("evidence"))
    return joined.withColumn(
        "income_vs_own_years", F.round(F.expr("income - usual_income") / scale, 3)
    )
