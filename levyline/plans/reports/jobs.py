"""Business reports on revenue and taxpayers. Amended returns are counted once, using the latest version."""

from pyspark.sql import DataFrame, SparkSession

from levyline.analytics import population, revenue
from levyline.functions.keys import taxpayer_key
from levyline.plans.shared import inputs
from levyline.sources.tables import read_table


def collection_trends_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate returns, tax payable and tax paid by assessment year, with the growth in tax paid."""
    return revenue.by_year(inputs.current_returns(spark, data_dir))


def collection_trends_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each filing season by day, with cumulative and rolling seven-day totals."""
    return revenue.aggregate_by_day(inputs.current_returns(spark, data_dir))


def revenue_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the revenue contribution of each postal code and region."""
    return revenue.aggregate_by_geography(inputs.read_current_mart(spark, data_dir))


def regional_revenue_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue by region and year directly from raw records, without a warehouse."""
    return revenue.aggregate_by_region_and_year(
        inputs.read_valid_records(spark, data_dir)
    )


def top_arrears_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten taxpayers by arrears in each region."""
    return revenue.get_top_arrears(inputs.read_current_mart(spark, data_dir))


def income_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each year's returns into exact income deciles and aggregate tax per decile."""
    return revenue.aggregate_by_income_decile(inputs.current_returns(spark, data_dir))


def demographic_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare average income and tax by name, filing status, residency and occupation."""
    return population.compute_demographic_averages(
        inputs.read_current_mart(spark, data_dir)
    )


def occupation_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure tax paid against tax payable for each occupation."""
    return population.compute_compliance(inputs.read_current_mart(spark, data_dir))


def income_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median of per-taxpayer year-on-year income growth, by occupation."""
    return population.compute_income_growth(inputs.read_current_mart(spark, data_dir))


def filer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly taxpayer cohort retention across stored and incoming returns."""
    stored = read_table(spark, data_dir, "stored_returns").select(
        "taxpayer_id", "assessment_year"
    )
    incoming = inputs.read_valid_records(spark, data_dir).select(
        taxpayer_key(), "assessment_year"
    )
    return population.retention(stored.union(incoming))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic 2% sample of current returns, stratified by region and year."""
    return population.sample_for_audit(inputs.read_current_mart(spark, data_dir))
