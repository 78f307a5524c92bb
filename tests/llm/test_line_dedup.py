"""Test line deduplication against a brute-force pairwise comparison. All texts are synthetic."""

import random
from itertools import batched, combinations
from string import ascii_lowercase

import pytest

from levyline.llm import line_dedup
from tests.compare import collect_sorted_tuples
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    documents,
    create_edge_case_documents,
    generate_text,
    find_connected_components,
)


def shingles(line):
    return {line[start : start + 8] for start in range(max(len(line) - 7, 1))}


def jaccard_similarity(a, b):
    return len(a & b) / len(a | b)


def apply_random_edits(line, rng, num_edits):
    for position in rng.sample(range(len(line)), num_edits):
        line = line[:position] + rng.choice("XYZé") + line[position + 1 :]
    return line


def brute_force_line_dedup(texts):
    lines = list(
        dict.fromkeys(
            line for text in texts for line in text.split("\n") if line.strip()
        )
    )
    shingle_sets = [shingles(line) for line in lines]
    edges = [
        (a, b)
        for a, b in combinations(range(len(lines)), 2)
        if jaccard_similarity(shingle_sets[a], shingle_sets[b]) >= 0.8
    ]
    representatives = {
        lines[root]: True
        for root in find_connected_components(range(len(lines)), edges).values()
    }
    deduplicated_docs = [
        [
            line
            for line in text.split("\n")
            if not line.strip() or representatives.pop(line, False)
        ]
        for text in texts
    ]
    return ["\n".join(doc_lines) for doc_lines in deduplicated_docs]


@pytest.mark.usefixtures("without_broadcasts")
def test_matches_brute_force_on_skewed_buckets_chains_and_exact_duplicates(spark):
    rng = random.Random(1)
    original = generate_text(1, 50)
    passage = generate_text(2, 40)
    chain = [generate_text(3, 40)]
    for _ in range(12):
        chain.append(apply_random_edits(chain[-1], rng, 1))
    lines = [
        *(apply_random_edits(original, rng, rng.randint(0, 7)) for _ in range(150)),
        *(f"{generate_text(100 + n, 9)} {passage}" for n in range(300)),
        *(
            apply_random_edits(f"{generate_text(100 + n, 9)} {passage}", rng, 1)
            for n in range(40)
        ),
        *chain,
        *["a line on every page", "short", "Short", "", "ha " * 90, "ha " * 20] * 30,
    ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)]
    result = line_dedup.drop_duplicate_lines(documents(spark, texts))
    assert collect_sorted_tuples(result, "doc_id", "text") == list(
        enumerate(brute_force_line_dedup(texts))
    )


def test_deduplicates_pairs_just_above_threshold_and_keeps_pairs_below(spark):
    rng = random.Random(2)
    pairs = [
        (line, apply_random_edits(line, rng, 2))
        for line in (generate_text(n, 27) for n in range(2500))
    ]
    result = line_dedup.drop_duplicate_lines(
        documents(spark, ["\n".join(pair) for pair in pairs])
    )
    removed_counts = [
        count for _, count in collect_sorted_tuples(result, "doc_id", "n_removed")
    ]
    outcomes = [
        (jaccard_similarity(*map(shingles, pair)), count)
        for pair, count in zip(pairs, removed_counts, strict=True)
    ]
    borderline = [count for similarity, count in outcomes if 0.8 <= similarity < 0.83]
    assert len(borderline) > 500 and sum(borderline) > 0.99 * len(borderline)
    assert {count for similarity, count in outcomes if similarity < 0.8} == {0}


def test_deduplicates_pairs_at_threshold_regardless_of_shingle_count(spark):
    rng, pairs_per_case = random.Random(3), 2000

    def generate_random_lines(length):
        return [
            "".join(rng.choices(ascii_lowercase, k=length))
            for _ in range(pairs_per_case)
        ]

    cases = {
        n: [(line, line[: n - (n - 7) // 5]) for line in generate_random_lines(n)]
        for n in (12, 17, 27, 37, 57)
    }
    cases["long but repetitive"] = [
        (unit * 30, unit * 30 + "XY") for unit in generate_random_lines(8)
    ]
    pairs = sum(cases.values(), [])
    assert {jaccard_similarity(*map(shingles, pair)) for pair in pairs} == {0.8}
    result = line_dedup.drop_duplicate_lines(
        documents(spark, ["\n".join(pair) for pair in pairs])
    )
    removed_counts = batched(
        (count for _, count in collect_sorted_tuples(result, "doc_id", "n_removed")),
        pairs_per_case,
    )
    false_negatives = {
        case: counts.count(0)
        for case, counts in zip(cases, removed_counts, strict=True)
    }
    assert max(false_negatives.values()) < 0.01 * pairs_per_case, false_negatives


def test_non_bmp_code_points_count_as_one_character(spark):
    rng, texts = random.Random(4), []
    # After one edit, short lines fall below the similarity threshold and long lines stay too far above it to be missed.
    for length in (*range(30, 79), *range(160, 200)):
        line = "".join(chr(0x20000 + rng.randrange(5000)) for _ in range(length))
        texts.append("\n".join([line, apply_random_edits(line, rng, 1), line[:-2]]))
    result = line_dedup.drop_duplicate_lines(documents(spark, texts))
    assert collect_sorted_tuples(result, "doc_id", "text") == list(
        enumerate(brute_force_line_dedup(texts))
    )


def test_edge_case_rows_keep_columns_and_only_later_duplicate_line_is_removed(spark):
    docs = create_edge_case_documents(spark)
    result = line_dedup.drop_duplicate_lines(docs)
    assert result.columns == [*docs.columns, "n_lines", "n_removed"]
    expected = docs.selectExpr(
        "doc_id", "if(doc_id = 6, '', text)", "int(doc_id <=> 6)", *CONFLICTING_COLUMNS
    )
    assert collect_sorted_tuples(
        result, "doc_id", "text", "n_removed", *CONFLICTING_COLUMNS
    ) == collect_sorted_tuples(expected)
    assert result.count() == len(EDGE_CASE_DOCUMENTS)


def test_empty_input_returns_empty_result(spark):
    assert line_dedup.drop_duplicate_lines(documents(spark, [])).isEmpty()
