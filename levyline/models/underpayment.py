"""Underpayment probability for a return, predicted from features known before any payment."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levyline.functions.rules import is_non_resident_sql
from levyline.models.training import training_set

# Features are on a similar scale because the same regularization penalty applies to all coefficients.
_FEATURES = {
    "log_income": "ln(greatest(annual_income, 1000) / 50000)",
    "relief_share": "4 * least(greatest(total_reliefs / greatest(annual_income, 1000), 0), 1)",
    "non_resident": is_non_resident_sql(),
    "no_pension": "coalesce(cpf_contribution, 0) <= 0",
    "has_foreign_income": "foreign_income > 0",
    "filed_after_april": "month(filing_date) > 4",
    "amended": "version > 1",
}
_NUM_HASH_FEATURES = 1 << 13
# L2 regularization acts as a Gaussian prior with this variance, which limits overfitting on rare words.
_PRIOR_VARIANCE = 0.5


def build_labeled_examples(mart: DataFrame) -> DataFrame:
    """Select returns with tax payable and a known payment, and add the ``underpaid`` label."""
    return mart.filter("tax_payable > 0 AND tax_paid IS NOT NULL").selectExpr(
        "*", "tax_paid < tax_payable AS underpaid"
    )


def features(returns: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Select the model features, key columns and ``passthrough_columns`` from mart rows."""
    return returns.selectExpr(
        "return_key",
        "version",
        *passthrough_columns,
        "coalesce(occupation, '') AS job_title",
        *(
            f"coalesce(double({expression}), 0) AS {name}"
            for name, expression in _FEATURES.items()
        ),
    )


def train(training_df: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression to features labelled with ``underpaid``; return ``None`` if there are no rows.

    The occupation is tokenized and feature-hashed, so an unseen title is scored by the words it shares
    with known ones, and the model's size does not depend on the number of titles.
    """
    labelled = training_df.selectExpr("*", "double(underpaid) AS label")
    with training_set(labelled, ["return_key", "version"]) as (cached, count):
        if not count:
            return None
        stages = [
            RegexTokenizer(
                inputCol="job_title", outputCol="words", pattern=r"\p{L}+", gaps=False
            ),
            HashingTF(
                inputCol="words",
                outputCol="word_flags",
                numFeatures=_NUM_HASH_FEATURES,
                binary=True,
            ),
            VectorAssembler(inputCols=[*_FEATURES, "word_flags"], outputCol="features"),
            LogisticRegression(
                regParam=1 / (_PRIOR_VARIANCE * count),
                standardization=False,
                maxIter=30,
                tol=1e-4,
            ),
        ]
        return Pipeline(stages=stages).fit(cached)


def score(model: PipelineModel | None, features_df: DataFrame) -> DataFrame:
    """Add ``risk``, the predicted probability of underpayment. It is 0.5 if there is no model."""
    if model is None:
        return features_df.withColumn("risk", F.lit(0.5))
    risk = F.round(vector_to_array("probability")[1], 4)
    return model.transform(features_df).select(*features_df.columns, risk.alias("risk"))
