"""Test source mixing against a reference that iteratively redistributes capped targets. All texts are synthetic."""

import math

import pytest

from levyline.llm import jobs, mixing
from tests.compare import get_data_dir, collect_dicts, table, collect_sorted_tuples
from tests.llm.corpus import read_generated_table, create_edge_case_documents

WEIGHT_SCHEMA = "source string, weight double"


def compute_capped_targets(sizes, weights):
    capped = set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(
            3 * sizes[source] for source in capped
        )
        scale = remaining_budget / sum(
            weight for source, weight in weights.items() if source not in capped
        )
        over_cap = {
            source for source in sizes if scale * weights[source] > 3 * sizes[source]
        }
        if over_cap <= capped:
            return {
                source: (
                    3 * sizes[source] if source in capped else scale * weights[source]
                )
                for source in sizes
            }
        capped |= over_cap


def assert_systematic_sampling(plan, docs):
    sources = sorted(
        {doc["source"] for doc in docs}, key=lambda source: (source is None, source)
    )
    doc_sizes_by_source = {source: {} for source in sources}
    for doc in docs:
        doc_sizes_by_source[doc["source"]][doc["doc_id"]] = len(
            doc["text"].encode().split()
        )
    source_sizes = {
        source: sum(doc_sizes.values())
        for source, doc_sizes in doc_sizes_by_source.items()
    }
    targets = compute_capped_targets(
        source_sizes, {source: index % 3 + 1 for index, source in enumerate(sources)}
    )
    plan_by_doc_id = {row["doc_id"]: row for row in plan}
    assert len(plan) == len(docs)
    for source, doc_sizes in doc_sizes_by_source.items():
        rate, rows = targets[source] / source_sizes[source], [
            plan_by_doc_id[doc_id] for doc_id in doc_sizes
        ]
        assert [(row["size"], row["source_size"]) for row in rows] == [
            (size, source_sizes[source]) for size in doc_sizes.values()
        ]
        assert all(row["target"] == pytest.approx(targets[source]) for row in rows)
        assert {row["copies"] for row in rows} <= {math.floor(rate), math.ceil(rate)}
        assert abs(sum(row["copies"] for row in rows) - rate * len(rows)) <= 1
        assert abs(
            sum(row["copies"] * row["size"] for row in rows) - targets[source]
        ) <= 1.1 * max(doc_sizes.values())


@pytest.mark.usefixtures("without_broadcasts")
def test_small_sources_are_successively_capped_regardless_of_partitioning(spark):
    counts = {"a": 2000, "b": 3, "c": 260, "é": 500, None: 200}
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs = [
        {"doc_id": n, "source": source, "text": "w " * (n * n % 23)}
        for n, source in enumerate(sources)
    ]
    docs_df = table(spark, "doc_id bigint, source string, text string", docs)
    plan, repartitioned_plan = (
        mixing.plan_mix(
            docs_df.repartition(num_partitions),
            jobs.assign_round_robin_weights(docs_df),
        )
        for num_partitions in (1, 5)
    )
    assert_systematic_sampling(collect_dicts(plan), docs)
    assert collect_sorted_tuples(plan) == collect_sorted_tuples(repartitioned_plan)


def test_job_meets_every_source_target(spark):
    assert_systematic_sampling(
        collect_dicts(jobs.source_mix(spark, get_data_dir("sf0.001"))),
        read_generated_table("documents"),
    )


def test_upsamples_edge_case_rows_unchanged_and_drops_unweighted_sources(spark):
    docs = create_edge_case_documents(spark)
    weights = table(
        spark, WEIGHT_SCHEMA, [("web", 1), (None, 1), ("books", None), ("absent", 5)]
    )
    assert collect_sorted_tuples(mixing.mix(docs, weights)) == [
        row
        for row in collect_sorted_tuples(docs.filter("NOT source <=> 'books'"))
        for _ in range(3)
    ]
    assert mixing.mix(docs.filter("doc_id IN (1, 2, 3)"), weights).isEmpty()
    assert mixing.mix(docs.limit(0), weights).isEmpty()
