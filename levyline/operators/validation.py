"""Validate returns against the data quality rules."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levyline.functions.rules import Rule, standard_rules
from levyline.operators.conform import (
    DEFAULT_SOURCE_FORMAT,
    SourceFormat,
    clean,
    with_expensive_columns,
)
from levyline.operators.numbering import number_in_order
from levyline.operators.windows import row_number, sum_before, with_window
from levyline.sources.sizes import is_small

STANDARD_RULES = standard_rules()


def apply_rules(
    returns: DataFrame, rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Add or replace one column per rule, ``dq_<domain>_pass`` per domain, and ``is_valid``.

    A domain passes, and a row is valid, unless one of its rules is false. Null results do not count as failures.
    """
    rules_by_flag: dict[str, list[Rule]] = {}
    for rule in rules:
        rules_by_flag.setdefault(f"dq_{rule.domain}_pass", []).append(rule)
    rules_by_flag["is_valid"] = list(rules)
    validated = with_expensive_columns(
        returns, {rule.name: F.expr(rule.condition) for rule in rules}
    ).withColumns(
        {
            name: F.expr(
                " AND ".join(f"{rule.name} IS NOT FALSE" for rule in flag_rules)
            )
            for name, flag_rules in rules_by_flag.items()
        }
    )
    # Besides reporting progress to listeners, the observed metric blocks predicate pushdown. Downstream
    # filters pushed to the scan would re-parse each field for every rule that reads it.
    return validated.observe(
        f"validated_{uuid.uuid4().hex}", F.expr("count(*) AS records")
    )


def validate(
    records: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    source_format: SourceFormat = DEFAULT_SOURCE_FORMAT,
) -> DataFrame:
    """Clean and validate raw records. Stateless, so it also works on streaming DataFrames."""
    return apply_rules(clean(records, source_format), rules)


def stage(
    records: DataFrame, batch_key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Assign a 1-based ``row_id`` within each batch, in input order.

    Validating after this step evaluates the rules once, in evenly sized tasks.
    """
    return with_window(records, batch_key, order, row_id=row_number())


def stage_for_load(validated: DataFrame, order: Sequence[str]) -> DataFrame:
    """Stage one batch and assign ``return_id`` to its valid rows. Large batches sort only the ``order`` columns."""
    if not is_small(validated):
        return number_in_order(validated, order, row_id="true", return_id="is_valid")
    id_columns = {"row_id": row_number(), "return_id": sum_before("int(is_valid)")}
    numbered = with_window(validated, [], order, **id_columns)
    return numbered.withColumn("return_id", F.expr("if(is_valid, return_id + 1, NULL)"))


def stage_failures(
    validated: DataFrame, batch_key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return only the quarantined rows, with the ``row_id`` that ``stage`` would assign.

    Valid rows still count toward the numbering, but their payload is dropped before the shuffle.
    """
    pruned = validated.selectExpr(
        *batch_key, *order, "if(is_valid, NULL, struct(*)) AS _failing"
    )
    numbered = with_window(pruned, batch_key, order, row_id=row_number())
    return numbered.filter("_failing IS NOT NULL").select("_failing.*", "row_id")


def filter_valid(validated: DataFrame) -> DataFrame:
    """Return the valid rows, which can be loaded into the star schema."""
    return validated.filter("is_valid")


def filter_quarantined(validated: DataFrame) -> DataFrame:
    """Return the rows that fail at least one rule."""
    return validated.filter("NOT is_valid")


def get_rule_columns(validated: DataFrame) -> list[str]:
    """Return the column names of the applied rules, in order."""
    return [name for name in validated.columns if name.startswith("rule_")]


def get_domain_columns(validated: DataFrame) -> dict[str, str]:
    """Map each data quality domain to its pass flag column."""
    return {
        name.removeprefix("dq_").removesuffix("_pass"): name
        for name in validated.columns
        if name.startswith("dq_") and name.endswith("_pass")
    }


def failed_rules(validated: DataFrame) -> Column:
    """Return a column with the comma-separated names of each row's failed rules."""
    name_exprs = ", ".join(
        f"if(NOT {rule}, '{rule}', NULL)" for rule in get_rule_columns(validated)
    )
    return F.expr(f"concat_ws(',', {name_exprs})")
