"""Tests that merges into bucketed tables shuffle unskewed keys only once. All records are synthetic."""

import re
from dataclasses import replace
from functools import partial

import pytest

from levyline.operators import history, mart, star, validation
from levyline.plans.shared.inputs import build_load_settings
from levyline.runs import BATCH_PREFIX, Run
from levyline.schema import FACT_CONTENT, FIELDS
from levyline.sources.scratch import materialize
from levyline.sources.tables import empty_table
from levyline.warehouse.tables import TABLE_SCHEMAS, FACTS, GEO, TAXPAYERS
from tests.compare import assert_same_rows, collect_dicts, table
from tests.made_up import RECORD_SCHEMA, make_record
from tests.sessions import session_settings, written_plans

pytestmark = pytest.mark.usefixtures("as_if_large")

RUNS = [Run.at(f"2025-0{month}-01T09:00") for month in (1, 2, 3)]
BUCKETS = 2
UNSKEWED_KEYS = [1, 2, 2, 3]
SKEWED_KEYS = [*UNSKEWED_KEYS, *[0] * 30]


def records(spark, taxpayer_numbers, first_id=0):
    """Build one record per list entry. A taxpayer's records either differ in amount and occupation or are duplicates."""
    rows = [
        make_record(
            record_id=first_id + index,
            nric=f"T{number:07d}A",
            tax_paid=str(index % 3),
            occupation=str(index % 3),
        )
        for index, number in enumerate(taxpayer_numbers)
    ]
    return materialize(table(spark, RECORD_SCHEMA, rows))


def filings(spark, taxpayer_numbers, first_id=0):
    keyed_df = star.with_fact_keys(
        validation.validate(records(spark, taxpayer_numbers, first_id))
    )
    return materialize(keyed_df.selectExpr("record_id AS return_id", *FACT_CONTENT))


def count_shuffles(plans):
    return len(re.findall(r"\bExchange\b", " ".join(plans)))


def assert_merges_facts_in_one_shuffle(spark, merge_fn, runs):
    empty_df = empty_table(spark, TABLE_SCHEMAS[FACTS])
    stored_df = materialize(merge_fn(empty_df, filings(spark, [1, 3, 4]), runs[0]))
    incoming_df = filings(spark, UNSKEWED_KEYS, 100)
    with written_plans() as plans:
        merged_df = materialize(
            merge_fn(stored_df, incoming_df, runs[1], buckets=BUCKETS)
        )
    assert (len(plans), count_shuffles(plans)) == (1, 1)
    skewed_df = filings(spark, SKEWED_KEYS, 200)
    bucketed_rows, unbucketed_rows = (
        collect_dicts(merge_fn(merged_df, skewed_df, runs[2], buckets=buckets))
        for buckets in (BUCKETS, None)
    )
    assert_same_rows(bucketed_rows, unbucketed_rows)


def test_fact_merge_shuffles_once_and_matches_unbucketed_merge_on_skewed_keys(spark):
    assert_merges_facts_in_one_shuffle(
        spark, partial(history.merge_facts, by_update_time=False), RUNS
    )


def test_streaming_fact_merge_shuffles_once(spark):
    batches = [
        replace(run, id=f"{BATCH_PREFIX}{batch_id}")
        for batch_id, run in enumerate(RUNS)
    ]
    assert_merges_facts_in_one_shuffle(spark, history.merge_streamed_facts, batches)


def test_mart_selects_highest_current_version_within_join_shuffle(spark):
    validated_df = materialize(validation.validate(records(spark, SKEWED_KEYS)))
    geo_df = materialize(
        history.merge_geography(
            empty_table(spark, TABLE_SCHEMAS[GEO]),
            star.build_geography(validated_df),
            RUNS[0],
        )
    )
    taxpayers_df = history.merge_taxpayers(
        empty_table(spark, TABLE_SCHEMAS[TAXPAYERS]),
        star.taxpayers(validated_df),
        RUNS[0],
    )
    # Deliberately corrupt the history by flagging every version as current.
    corrupt_history_df = materialize(
        taxpayers_df.drop("is_current").selectExpr("*", "true AS is_current")
    )
    unskewed_df = filings(spark, UNSKEWED_KEYS)
    skewed_df = filings(spark, [*SKEWED_KEYS, 9])
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}
    ), written_plans() as plans:
        materialize(mart.build_mart(unskewed_df, corrupt_history_df, geo_df, BUCKETS))
    assert "_lane" in plans[0] and "hashpartitioning(taxpayer_id" not in plans[0]
    bucketed_df, unbucketed_df = (
        mart.build_mart(skewed_df, corrupt_history_df, geo_df, buckets)
        for buckets in (BUCKETS, None)
    )
    assert bucketed_df.columns == unbucketed_df.columns
    assert_same_rows(collect_dicts(bucketed_df), collect_dicts(unbucketed_df))


def count_history_shuffles(plans):
    """Return the shuffle count for each job that writes history rows, as intermediate or final output."""
    return [count_shuffles([plan]) for plan in plans if "_incoming" in plan]
