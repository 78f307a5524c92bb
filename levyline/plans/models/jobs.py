"""Jobs for approximate statistics, machine learning and forecasting."""

from pyspark.ml.regression import LinearRegressionModel
from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levyline.analytics import sketches
from levyline.models import (
    anomalies,
    expected_tax,
    forecast,
    outliers,
    segments,
    underpayment,
)
from levyline.models.training import HOLDOUT_CONDITION
from levyline.plans.shared import inputs
from levyline.plans.shared.inputs import DEFAULT_RUN, resolve_output_folder
from levyline.runs import Run
from levyline.sources.scratch import materialize
from levyline.sources.store import Store
from levyline.sources.zones import overwrite_partitions

_TAX_MODEL = "expected_tax_model"


def approx_distinct_taxpayers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a sketch per run, year and region, and estimate distinct taxpayers from the sketches alone."""
    folder = f"{resolve_output_folder(spark, output_dir)}/taxpayer_sketches"
    stored = overwrite_partitions(
        sketches.taxpayer_sketches(inputs.read_valid_records(spark, data_dir)),
        folder,
        "run_no",
    )
    return sketches.estimate_distinct_taxpayers(stored)


def approx_income_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate income percentiles for each year and occupation."""
    return sketches.estimate_income_percentiles(
        inputs.read_current_mart(spark, data_dir)
    )


def frequent_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs, accounts and addresses that appear in at least 1% of a run's records."""
    return sketches.find_frequent_values(inputs.read_cleaned_records(spark, data_dir))


def income_outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute income outlier bounds per occupation to catch unit errors that pass validation."""
    return outliers.compute_income_bounds(inputs.read_current_mart(spark, data_dir))


def underpayment_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train an underpayment classifier on 80% of taxpayers, save it, and score the training and holdout sets."""
    examples = underpayment.build_labeled_examples(
        inputs.read_current_mart(spark, data_dir)
    )
    features = materialize(
        underpayment.features(examples, f"{HOLDOUT_CONDITION} AS held_out", "underpaid")
    )
    model = underpayment.train(features.filter("NOT held_out"))
    _publish_model(spark, output_dir, "underpayment_model", model)
    return underpayment.score(model, features).select(
        "return_key", "version", "held_out", "underpaid", "risk"
    )


def expected_tax_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a tax schedule regression on 80% of taxpayers, save it, and score the training and holdout sets."""
    features = _build_declared_tax_features(spark, data_dir)
    model = expected_tax.train(features.filter("NOT held_out"))
    _publish_model(spark, output_dir, _TAX_MODEL, model)
    predictions = expected_tax.predict(model, features)
    return predictions.select(
        "return_key", "version", "held_out", "tax_payable", "expected_tax"
    )


def declared_tax_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare each valid incoming return's declared tax with the tax predicted from stored returns.

    Uses the model saved in ``output_dir``, training and saving one only if none exists. If there are also
    no stored returns to train on, every record is returned with null results.
    """
    output_columns = ("record_id", "nric", "assessment_year", "tax_payable")
    store = Store(spark, resolve_output_folder(spark, output_dir))
    if store.has(_TAX_MODEL):
        model = LinearRegressionModel.load(store.attachment(_TAX_MODEL))
    else:
        model = expected_tax.train(_build_declared_tax_features(spark, data_dir))
        _publish_model(spark, store.root, _TAX_MODEL, model)
    returns_with_tax = inputs.read_valid_records(spark, data_dir).filter(
        "tax_payable IS NOT NULL"
    )
    predictions = expected_tax.predict(
        model, expected_tax.features(returns_with_tax, *output_columns)
    )
    if model is None:
        predictions = predictions.withColumn("expected_tax", F.lit(None).cast("double"))
    return expected_tax.flag_exceptions(predictions).select(
        *output_columns, "expected_tax", "gap", "is_exception"
    )


def taxpayer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster taxpayers into six segments by income, reliefs and dependents."""
    return segments.segment_taxpayers(inputs.read_current_mart(spark, data_dir))


def collection_forecast(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Forecast next filing season's returns and tax paid, per region and week."""
    return forecast.forecast_next_season(_build_weekly_history(spark, data_dir, run))


def collection_forecast_backtest(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Backtest the forecast on the last filing season against a seasonal naive baseline."""
    return forecast.backtest(_build_weekly_history(spark, data_dir, run))


def unusual_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank valid records by their deviation from the taxpayer's other years and from peers."""
    return anomalies.rank_returns(
        inputs.read_valid_records(spark, data_dir),
        inputs.read_current_mart(spark, data_dir),
    )


def _build_declared_tax_features(spark: SparkSession, data_dir: str) -> DataFrame:
    returns_with_tax = inputs.read_current_mart(spark, data_dir).filter(
        "tax_payable IS NOT NULL"
    )
    passthrough_columns = (
        "return_key",
        "version",
        f"{HOLDOUT_CONDITION} AS held_out",
        "tax_payable",
    )
    return materialize(expected_tax.features(returns_with_tax, *passthrough_columns))


def _build_weekly_history(spark: SparkSession, data_dir: str, run: Run) -> DataFrame:
    stored = inputs.read_current_mart(spark, data_dir)
    incoming = inputs.read_valid_records(spark, data_dir)
    return forecast.build_weekly_history(stored, incoming, run.local_date)


def _publish_model(
    spark: SparkSession, output_dir: str | None, name: str, model: MLWritable | None
) -> None:
    """Save a new model version, retaining earlier ones. ``Store.attachment`` resolves to the latest."""
    if model is not None:
        txn = Store(spark, resolve_output_folder(spark, output_dir)).begin("train")
        model.write().overwrite().save(txn.attach(name))
        txn.commit()
