"""Expected tax given a return's income, reliefs and residency, learned from declared amounts.

A tax schedule is piecewise linear in chargeable income, so the model is a linear regression on the
amount of income in each band. Its coefficients are marginal rates.
"""

from itertools import pairwise

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levyline.functions.rules import is_non_resident_sql
from levyline.models.training import training_set

# Band boundaries in thousands, finer where most incomes lie. This is a modelling grid, not the statutory schedule.
_BAND_BOUNDARIES = (
    0,
    10,
    20,
    25,
    30,
    40,
    50,
    60,
    80,
    100,
    120,
    160,
    200,
    250,
    320,
    500,
    1000,
    10**14,
)
# Residuals are scaled by income plus this amount, so that neither low nor high incomes dominate the fit.
_ERROR_FLOOR = 20_000
# For each iteration, the relative error in the previous fit at which a row gets half weight.
_HALF_WEIGHT_ERRORS = (0.25, 0.02, 0.002)


def features(returns: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Select the model features and ``passthrough_columns`` from mart rows or valid records.

    The mart holds current residency. A negligible pension contribution indicates that the taxpayer
    was a non-resident at filing time, so it serves as a second signal.
    """
    return returns.selectExpr(
        *passthrough_columns,
        "double(greatest(annual_income - total_reliefs, 0)) AS taxed_income",
        "coalesce(cpf_contribution >= 1, false) AS has_pension",
        f"coalesce({is_non_resident_sql()}, false) AS non_resident",
    )


def train(training_df: DataFrame) -> LinearRegressionModel | None:
    """Fit the tax schedule to features labelled with ``tax_payable``; return ``None`` if there are no rows.

    The input must include ``return_key`` and ``version``. All rows are used, but declared amounts include
    unit errors, so the fit uses iteratively reweighted least squares with Cauchy weights to downweight outliers.
    """
    scale = f"(taxed_income + {_ERROR_FLOOR})"
    regression = LinearRegression(weightCol="weight", solver="normal", regParam=1e-3)
    labelled = training_df.selectExpr("*", "double(tax_payable) AS label")
    with training_set(labelled, ["return_key", "version"]) as (cached, count):
        if not count:
            return None
        examples = _with_band_features(cached)
        predictions = examples.withColumn("prediction", F.lit(0.0))
        for half_weight_error in _HALF_WEIGHT_ERRORS:
            scaled_residual = f"(label - prediction) / ({half_weight_error} * {scale})"
            weight = f"pow({_ERROR_FLOOR} / {scale}, 2) / (1 + pow({scaled_residual}, 2)) AS weight"
            model = regression.fit(predictions.selectExpr(*examples.columns, weight))
            predictions = model.transform(examples)
        return model


def predict(model: LinearRegressionModel | None, features_df: DataFrame) -> DataFrame:
    """Add ``expected_tax``, rounded to cents and floored at zero. It is 0 if there is no model."""
    if model is None:
        return features_df.withColumn("expected_tax", F.lit(0.0))
    predictions = model.transform(_with_band_features(features_df))
    return predictions.selectExpr(
        *features_df.columns, "greatest(round(prediction, 2), 0D) AS expected_tax"
    )


def flag_exceptions(
    predictions: DataFrame, abs_tolerance: float = 200, rel_tolerance: float = 0.25
) -> DataFrame:
    """Add the ``gap`` between declared and expected tax, and flag rows where it exceeds both tolerances."""
    gaps = predictions.selectExpr("*", "round(tax_payable - expected_tax, 2) AS gap")
    return gaps.selectExpr(
        "*",
        f"abs(gap) > greatest({abs_tolerance}, {rel_tolerance} * expected_tax) AS is_exception",
    )


def _with_band_features(df: DataFrame) -> DataFrame:
    band_terms = [
        f"if(has_pension, least(greatest(taxed_income - {low}e3, 0), {high - low}e3), 0)"
        for low, high in pairwise(_BAND_BOUNDARIES)
    ]
    flat_rate_terms = [
        "if(has_pension, 0, taxed_income)",
        "if(has_pension AND non_resident, taxed_income, 0)",
    ]
    return df.withColumn(
        "features",
        array_to_vector(F.expr(f"array({', '.join(band_terms + flat_rate_terms)})")),
    )
