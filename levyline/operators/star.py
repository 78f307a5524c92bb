"""Transform a batch of valid tax returns into a star schema of geography, taxpayers and facts.

Surrogate keys are hashes of natural keys, so no joins are needed to link the three tables. ``order_column``
must be unique within the batch and increase with the input order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levyline.functions import keys
from levyline.functions.geography import region
from levyline.operators.windows import row_number, with_window
from levyline.schema import ATTRIBUTES, FACT_CONTENT, MEASURES, TAXPAYER_CONTENT
from levyline.sources.scratch import materialize
from levyline.sources.sizes import estimate_filing_count

FILING_FIELDS = ("nric", "assessment_year", "filing_date", *MEASURES)
STAR_FIELDS = (*FILING_FIELDS, *ATTRIBUTES)


def build_geography(valid_df: DataFrame) -> DataFrame:
    """Return each distinct postal code with its surrogate key and region."""
    postal_codes = valid_df.select("postal_code").distinct()
    return postal_codes.select(
        keys.geo_key().alias("geo_id"), "postal_code", region().alias("region")
    )


def taxpayers(
    valid_df: DataFrame, order_column: str = "record_id", batch: Sequence[str] = ()
) -> DataFrame:
    """Return each distinct set of attributes per national id, with the position of its first occurrence."""
    return (
        valid_df.groupBy(*batch, "nric", *ATTRIBUTES)
        .agg(F.expr(f"min({order_column}) AS first_record_id"))
        .withColumns({"taxpayer_id": keys.taxpayer_key(), "geo_id": keys.geo_key()})
        .selectExpr(*batch, "first_record_id", *TAXPAYER_CONTENT)
    )


def with_fact_keys(valid_df: DataFrame) -> DataFrame:
    """Add ``return_key`` and replace the source ``taxpayer_id`` with the warehouse surrogate key."""
    return valid_df.withColumns(
        {"return_key": keys.return_key(), "taxpayer_id": keys.taxpayer_key()}
    )


def facts(valid_df: DataFrame, order_column: str = "record_id") -> DataFrame:
    """Build one fact per return, numbered from 1 in input order, with surrogate keys replacing the national id."""
    filings = materialize(valid_df.selectExpr(order_column, *FILING_FIELDS))
    numbered = with_window(
        filings,
        [],
        [order_column],
        estimate_filing_count(filings),
        return_id=row_number(),
    )
    return with_fact_keys(numbered).selectExpr("return_id", *FACT_CONTENT)


def filter_new_filings(filings: DataFrame, fact_history: DataFrame) -> DataFrame:
    """Return the filings whose content matches no stored version. Joining on a struct makes the match null-safe."""
    content_sql = f"struct({', '.join(FACT_CONTENT)}) AS _content"
    stored = fact_history.selectExpr(content_sql).distinct()
    return (
        filings.selectExpr("*", content_sql)
        .join(stored, "_content", "left_anti")
        .drop("_content")
    )
