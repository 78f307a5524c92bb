"""Tests that skew-aware operators return the same results as their naive equivalents."""

import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from levyline.operators import windows
from levyline.operators.components import connected_components
from levyline.operators.intervals import point_in_time_join
from levyline.operators.near_matches import join_within_one_edit
from levyline.operators.skew import (
    absent_from,
    lookup_join,
    present_in,
    find_duplicates_by_key,
)
from levyline.sources.scratch import materialize
from tests.compare import table, collect_sorted_tuples
from tests.sessions import session_settings


def create_skewed_rows(spark, num_rows=3000):
    """Return a DataFrame where 80% of the keys are 0 or null and the `rare` column is mostly null."""
    return spark.range(num_rows, numPartitions=3).selectExpr(
        "CASE WHEN id % 5 < 3 THEN 0 WHEN id % 5 = 4 THEN id div 20 END AS key",
        "nullif(id % 3, 0) AS day",
        "id",
        "id % 7 AS amount",
        "if(id % 400 < 3, id, NULL) AS rare",
    )


def get_largest_partition_share(spark, df):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_ids = (
            df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
        )
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("key", [["key"], []])
def test_window_functions_match_native_spark_windows(spark, key):
    skewed_df = create_skewed_rows(spark)
    actual_df = windows.with_window(
        skewed_df,
        key,
        ["day", "id"],
        number=windows.row_number(),
        before=windows.sum_before("amount"),
        everything=windows.sum_all("amount"),
        first=windows.first_value("id"),
        previous=windows.previous_value("rare"),
        following=windows.next_value("rare"),
    )
    partition_clause = "PARTITION BY key" if key else ""
    window_spec = f"({partition_clause} ORDER BY day, id)"
    expected_df = skewed_df.selectExpr(
        "*",
        f"row_number() OVER {window_spec}",
        f"sum(amount) OVER {window_spec} - amount",
        f"sum(amount) OVER ({partition_clause})",
        f"first(id) OVER {window_spec}",
        f"lag(rare) IGNORE NULLS OVER {window_spec}",
        f"lead(rare) IGNORE NULLS OVER {window_spec}",
    )
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(expected_df)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("key", [["key"], []])
def test_window_distributes_hot_key_across_partitions(spark, key):
    numbered_df = windows.with_window(
        create_skewed_rows(spark), key, ["id"], number=windows.row_number()
    )
    assert get_largest_partition_share(spark, numbered_df) < 0.45


@pytest.mark.usefixtures("as_if_large")
def test_window_handles_thousands_of_shuffle_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        numbered_df = windows.with_window(
            create_skewed_rows(spark, 100_000), [], ["id"], number=windows.row_number()
        )
    assert numbered_df.filter("number = id + 1").count() == 100_000


@pytest.mark.usefixtures("as_if_large")
def test_lookup_join_distributes_hot_key_and_matches_left_join(spark):
    skewed_df = create_skewed_rows(spark).filter("key IS NOT NULL OR id < 50")
    lookup_df = spark.range(0, 100, 2).selectExpr("id AS key", "id + 1 AS label")
    joined_df = lookup_join(skewed_df, lookup_df, ["key"], spread=["id"])
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed_df.join(lookup_df, "key", "left")
    )
    assert get_largest_partition_share(spark, joined_df) < 0.45


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("pick", "negation"), [(present_in, ""), (absent_from, "NOT")])
def test_aqe_splits_skewed_partition_in_semi_and_anti_joins(
    spark, capsys, pick, negation
):
    skewed_df = create_skewed_rows(spark, 30_000)
    filtered_df = pick(
        skewed_df, skewed_df.filter("key IS NULL OR key % 2 = 0"), ["key"]
    )
    low_skew_thresholds = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1000",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1000",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with session_settings(spark, low_skew_thresholds):
        assert collect_sorted_tuples(filtered_df) == collect_sorted_tuples(
            skewed_df.filter(f"{negation} (key IS NULL OR key % 2 = 0)")
        )
    filtered_df.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.usefixtures("either_size")
def test_point_in_time_join_matches_brute_force(spark):
    rng = random.Random(1)
    offsets = [sign * 7**power for sign in (1, -1) for power in range(19)] + [
        0,
        15,
        16,
        17,
        256,
    ]
    timestamps = [
        datetime(1970, 1, 1, tzinfo=UTC) + timedelta(microseconds=offset)
        for offset in offsets
    ]
    history = [
        (rng.choice([0, 0, *range(9)]), n, *rng.choices(timestamps, k=2))
        for n in range(150)
    ]
    probes = [(key, ts) for key in range(10) for ts in timestamps]
    joined_df = point_in_time_join(
        table(spark, "key int, at timestamp", probes),
        table(
            spark,
            "key int, version int, effective_start timestamp, effective_end timestamp",
            history,
        ),
        "key",
        "at",
        spread=["at"],
    )
    assert collect_sorted_tuples(joined_df, "key", "at", "in_force.version") == [
        (
            key,
            ts,
            max(
                (n for k, n, start, end in history if k == key and start <= ts < end),
                default=None,
            ),
        )
        for key, ts in sorted(probes)
    ]


def test_join_within_one_edit_matches_brute_force(spark):
    rng = random.Random(2)
    alphabet = "ab𠀋 "
    long_text = "".join(rng.choices("ab", k=5000))

    def generate_text_rows(*long_texts):
        short_rows = {
            (rng.randrange(2), "".join(rng.choices(alphabet, k=rng.randrange(5))))
            for _ in range(150)
        }
        return short_rows | {(0, text) for text in long_texts}

    def generate_edit_variants(text):
        splits = [(text[:i], text[i:]) for i in range(len(text) + 1)]
        return {
            prefix + char + suffix[skip:]
            for prefix, suffix in splits
            for char in ["", *alphabet]
            for skip in (0, 1)
        }

    left = generate_text_rows(long_text)
    right = generate_text_rows(
        long_text[:-1], long_text[:-2], long_text[:4000] + " " + long_text[4001:]
    )
    input_dfs = (table(spark, "block int, text string", rows) for rows in (left, right))
    assert collect_sorted_tuples(
        join_within_one_edit(*input_dfs, "text", ["block"])
    ) == sorted(
        (block, text, variant, int(text != variant))
        for block, text in left
        for variant in generate_edit_variants(text)
        if (block, variant) in right
    )


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    chain = [(n, n + 1) for n in range(300)]
    star = [(1000, n) for n in range(1001, 1100)]
    cycle = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000)]
    edges_df = table(
        spark, "a int, b int", [*chain, *star, *cycle, (3000, 3000), (3001, None)]
    )
    components_df = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(F.min("vertex"), F.count("*"))
    )
    assert collect_sorted_tuples(components_df.drop("component")) == [
        (0, 301),
        (1000, 100),
        (2000, 3),
    ]


@pytest.mark.usefixtures("either_size")
def test_finds_all_rows_with_duplicate_keys_regardless_of_skew(spark):
    keys = [*range(300), *range(0, 300, 7), *[-1] * 200, None, None]
    input_df = materialize(
        table(spark, "key int, number int", zip(keys, range(len(keys))))
    )
    duplicates_df = find_duplicates_by_key(input_df, ["key"], ["number"])
    assert duplicates_df.columns == input_df.columns
    assert collect_sorted_tuples(duplicates_df, "number") == [
        (i,) for i, key in enumerate(keys) if keys.count(key) > 1
    ]
