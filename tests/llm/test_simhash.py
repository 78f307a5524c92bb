"""Test SimHash and its anchor edges against a brute-force pairwise comparison. All texts are synthetic."""

import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from levyline.llm import jobs, simhash
from tests.compare import get_data_dir, table, collect_sorted_tuples
from tests.llm.corpus import (
    documents,
    read_generated_table,
    create_edge_case_documents,
    find_connected_components,
)


def fingerprint(text):
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def test_fingerprints_match_reference_for_short_blank_and_unusual_texts(spark):
    texts = [
        None,
        "",
        " \x0b\x0c",
        "One",
        "ONE two",
        "a b c d",
        "É\xa0é\x1cx É y z",
        "a a a a a b",
    ]
    result = documents(spark, texts).select(
        "doc_id", simhash.fingerprint(F.col("text"))
    )
    assert [value % 2**64 for _, value in collect_sorted_tuples(result)] == [
        fingerprint(text) for text in texts
    ]


@pytest.mark.parametrize("distance", [1, 3, 4])
def test_anchor_edges_preserve_connected_components_on_skewed_data(spark, distance):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(300)] + [0] * 100
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        for centre in centres * 2
    }
    fingerprints = [value - 2**63 for value in fingerprints]
    similar_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    edges = simhash.build_anchor_edges(
        table(spark, "fingerprint bigint", zip(fingerprints)), distance, tile_side=32
    )
    assert find_connected_components(
        fingerprints, collect_sorted_tuples(edges)
    ) == find_connected_components(fingerprints, similar_pairs)


@pytest.mark.usefixtures("without_broadcasts")
def test_job_matches_brute_force(spark):
    fingerprints = {
        doc["doc_id"]: fingerprint(doc["text"])
        for doc in read_generated_table("documents")
    }
    similar_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in find_connected_components(
            fingerprints, similar_pairs
        ).items()
    ]
    assert collect_sorted_tuples(
        jobs.simhash_components(spark, get_data_dir("sf0.001"))
    ) == sorted(expected)


def test_keeps_exactly_one_edge_case_row_per_component(spark):
    docs = create_edge_case_documents(spark)
    expected = docs.filter("doc_id IS NULL OR doc_id NOT IN (2, 3, 6)").distinct()
    assert collect_sorted_tuples(
        simhash.drop_near_duplicates(docs)
    ) == collect_sorted_tuples(expected)
    assert simhash.drop_near_duplicates(docs.limit(0)).isEmpty()
