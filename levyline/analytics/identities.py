"""Entity resolution for missing NRICs, misspelt occupations and linked accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levyline.operators.components import connected_components
from levyline.operators.near_matches import join_within_one_edit
from levyline.operators.skew import lookup_join
from levyline.sources.scratch import materialize, materialize_if_expensive

MAX_ACCOUNTS_PER_NRIC = 20


def suggest_nrics(validated: DataFrame) -> DataFrame:
    """Suggest replacements for missing or invalid NRICs from valid records with the same postal code.

    Names must be within edit distance 1, ignoring case and surrounding spaces. Fuzzy matching runs on
    distinct names, and the results are then joined back to the invalid records.
    """
    person_keys = ["postal_code", "name"]
    identities = materialize(
        validated.filter("is_valid OR NOT rule_nric_format")
        .selectExpr(
            "postal_code",
            "lower(trim(full_name)) AS name",
            "if(is_valid, nric, NULL) AS suggested_nric",
            "if(is_valid, NULL, record_id) AS record_id",
        )
        .filter("name != '' AND postal_code IS NOT NULL")
        .distinct()
    )
    invalid = identities.filter("record_id IS NOT NULL").drop("suggested_nric")
    valid = identities.filter("suggested_nric IS NOT NULL").drop("record_id")
    fuzzy_matches = join_within_one_edit(
        invalid.select(*person_keys).distinct(),
        valid.select(*person_keys).distinct(),
        "name",
        ["postal_code"],
    )
    suggestions = materialize(
        fuzzy_matches.join(
            valid.withColumnRenamed("name", "match"), ["postal_code", "match"]
        )
        .groupBy(*person_keys, "suggested_nric")
        .agg(F.expr("min(distance) AS distance"))
    )
    candidate_counts = suggestions.groupBy(*person_keys).agg(
        F.expr("count(*) AS candidates")
    )
    suggestions_with_counts = lookup_join(
        suggestions, candidate_counts, person_keys, spread=["suggested_nric"]
    )
    return (
        lookup_join(invalid, suggestions_with_counts, person_keys, spread=["record_id"])
        .filter("suggested_nric IS NOT NULL")
        .select("record_id", "suggested_nric", "distance", "candidates")
    )


def standard_occupations(returns: DataFrame) -> DataFrame:
    """Map each occupation to the most frequent spelling within edit distance 1, ignoring case."""
    spellings = materialize(
        returns.filter("occupation != ''")
        .groupBy("occupation")
        .agg(F.expr("count(*) AS row_count"))
        .withColumn("folded", F.lower("occupation"))
    )
    top_spellings = spellings.groupBy("folded").agg(
        F.expr("min(struct(-row_count AS minus, occupation)) AS best")
    )
    canonical_spellings = (
        join_within_one_edit(
            top_spellings.select("folded"), top_spellings.select("folded"), "folded"
        )
        .join(top_spellings.withColumnRenamed("folded", "match"), "match")
        .groupBy("folded")
        .agg(F.expr("min(best) AS best"))
    )
    return spellings.join(canonical_spellings, "folded").selectExpr(
        "occupation",
        "row_count",
        "best.occupation AS standard_occupation",
        "-best.minus AS standard_count",
    )


def group_linked_accounts(
    validated: DataFrame, max_accounts_per_nric: int = MAX_ACCOUNTS_PER_NRIC
) -> DataFrame:
    """Group sender accounts into connected components linked by shared NRICs.

    An NRIC used by more than ``max_accounts_per_nric`` accounts is treated as a placeholder and ignored.
    """
    account_nrics = materialize(
        validated.filter("taxpayer_id IS NOT NULL AND rule_nric_format")
        .selectExpr("taxpayer_id AS account", "nric")
        .distinct()
    )
    # Link each non-placeholder NRIC's accounts to the lowest account ID, so each account-NRIC pair needs one edge.
    hubs = (
        account_nrics.groupBy("nric")
        .agg(F.expr("min(account) AS hub"), F.expr("count(*) AS users"))
        .filter(f"users <= {max_accounts_per_nric}")
    )
    edges = materialize_if_expensive(
        lookup_join(account_nrics, hubs, ["nric"], spread=["account"]).select(
            "account", "hub"
        )
    )
    components = connected_components(edges.toDF("a", "b")).withColumnRenamed(
        "vertex", "account"
    )
    members = materialize_if_expensive(
        edges.groupBy("account")
        .agg(F.expr("count_if(account = hub) AS own_nrics"))
        .join(components, "account", "left")
        .withColumn("component", F.coalesce("component", "account"))
    )
    group_stats = members.groupBy("component").agg(
        F.expr("min(account) AS group_id"),
        F.expr("count(*) AS accounts"),
        F.expr("sum(own_nrics) AS nrics"),
    )
    account_groups = lookup_join(
        members, group_stats, ["component"], spread=["account"]
    )
    return account_groups.select("account", "group_id", "accounts", "nrics")
