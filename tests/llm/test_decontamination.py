"""Tests for spaced-seed decontamination against brute-force alignment. All texts are synthetic."""

import random
from itertools import combinations

import pytest

from levyline.llm import decontamination, jobs
from levyline.llm.decontamination import SpacedSeeds
from tests.compare import get_data_dir, table, collect_sorted_tuples
from tests.llm.corpus import (
    documents,
    read_generated_table,
    create_edge_case_documents,
    generate_text,
    words,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def overlaps(text, item):
    for offset in range(-len(item), len(text)):
        matches = [
            0 <= offset + i < len(text) and text[offset + i] == word
            for i, word in enumerate(item)
        ]
        if any(sum(matches[start : start + 16]) >= 13 for start in range(len(item))):
            return True
    return False


def test_matching_tolerates_any_three_substitutions_but_not_four(spark):
    item = words(1, 16)
    substitutions = [
        *combinations(range(16), 3),
        *list(combinations(range(16), 4))[::9],
    ]
    texts = [
        " ".join("zzz" if i in positions else word for i, word in enumerate(item))
        for positions in substitutions
    ]
    flags_df = decontamination.flag_contamination(
        documents(spark, texts), table(spark, BENCHMARK_SCHEMA, [(1, " ".join(item))])
    )
    assert collect_sorted_tuples(flags_df, "doc_id", "contaminated") == [
        (n, len(positions) == 3) for n, positions in enumerate(substitutions)
    ]


@pytest.mark.usefixtures("without_broadcasts")
def test_overlaps_match_brute_force_alignment(spark):
    rng = random.Random(3)
    items = [words(n, 20 + 5 * n) for n in range(5)]
    texts = []
    for n in range(150):
        excerpt = rng.choice(items)[rng.randrange(8) :][: rng.randint(10, 30)]
        noisy_excerpt = [word if rng.random() < 0.85 else "zzz" for word in excerpt]
        texts.append(
            words(100 + n, rng.randrange(4))
            + noisy_excerpt
            + words(300 + n, rng.randrange(4))
        )
    expected = {
        (n, m)
        for n, text in enumerate(texts)
        for m, item in enumerate(items)
        if overlaps(text, item)
    }
    benchmark_df = table(spark, BENCHMARK_SCHEMA, enumerate(map(" ".join, items)))
    overlaps_df = decontamination.find_overlaps(
        documents(spark, [*map(" ".join, texts)]), benchmark_df
    )
    assert (
        set(collect_sorted_tuples(overlaps_df, "doc_id", "item_id")) == expected
        and 30 < len(expected) < 120
    )


def test_spans_ignore_case_and_punctuation_and_short_items_require_full_match(spark):
    benchmark_df = table(
        spark,
        BENCHMARK_SCHEMA,
        [(1, generate_text(1, 20)), (2, generate_text(2, 7)), (3, generate_text(3, 5))],
    )
    texts = [
        f"{generate_text(9, 3)} {', '.join(words(1, 20)).upper()}! end",
        generate_text(2, 7),
        generate_text(2, 6),
        generate_text(3, 5),
    ]
    overlaps_df = decontamination.find_overlaps(documents(spark, texts), benchmark_df)
    assert collect_sorted_tuples(overlaps_df) == [
        (0, 1, 3, 23, 20),
        (1, 2, 0, 7, 7),
        (3, 3, 0, 5, 5),
    ]


def test_detects_short_items_and_items_without_spaces(spark):
    short_item = "Who painted Guernica in 1937?"
    cjk_item = "下列哪一项是太阳系中体积最大的行星并且拥有最多的卫星"
    benchmark_df = table(
        spark, BENCHMARK_SCHEMA, [(1, short_item), (2, cjk_item), (3, "Quokka")]
    )
    texts = [
        f"Quiz: {short_item} Picasso.",
        short_item.replace("1937", "1938"),
        f"第三题{cjk_item.replace('大', '小')}呢",
        "a quokka",
    ]
    docs_df = documents(spark, texts)
    overlaps_df = decontamination.find_overlaps(docs_df, benchmark_df)
    assert collect_sorted_tuples(overlaps_df) == [
        (0, 1, 1, 6, 5),
        (2, 2, 3, 29, 25),
        (3, 3, 1, 2, 1),
    ]
    clean_df = decontamination.drop_contaminated(
        docs_df, benchmark_df, SpacedSeeds(min_tokens=2)
    )
    assert collect_sorted_tuples(clean_df, "doc_id") == [(1,), (3,)]


def test_bloom_filter_prunes_most_unmatched_seeds_for_large_benchmark(spark):
    benchmark_df, corpus_df = (
        spark.range(*ids).selectExpr("xxhash64(id) AS seed")
        for ids in [(0, 10**6), (-(10**6), 1000)]
    )
    candidates_df = decontamination._apply_bloom_filter(corpus_df, benchmark_df)
    assert (
        candidates_df.join(benchmark_df, "seed").count() == 1000
        and candidates_df.count() < 2000
    )


def test_rejects_masks_that_can_miss_overlaps():
    with pytest.raises(ValueError, match="can miss"):
        SpacedSeeds(masks=("111111",))


def test_handles_edge_case_rows_and_empty_inputs(spark):
    docs_df = create_edge_case_documents(spark)
    suffix = " ".join(words(9, 60_000)[-20:])
    benchmark_df = table(
        spark,
        BENCHMARK_SCHEMA,
        [(1, None), (2, ""), (None, generate_text(8, 20)), (4, suffix), (4, suffix)],
    )
    assert collect_sorted_tuples(
        decontamination.drop_contaminated(docs_df, benchmark_df)
    ) == collect_sorted_tuples(docs_df.filter("doc_id > 0"))
    assert (
        decontamination.drop_contaminated(docs_df, benchmark_df.limit(0)).count()
        == docs_df.count()
    )
    assert decontamination.flag_contamination(docs_df.limit(0), benchmark_df).isEmpty()


def test_job_flags_documents_containing_benchmark_items(spark):
    def normalize(text):
        return "".join(filter(str.isalnum, text.lower()))

    items = [normalize(item["text"]) for item in read_generated_table("benchmark")]
    expected = [
        (doc["doc_id"], any(item in normalize(doc["text"]) for item in items))
        for doc in read_generated_table("documents")
    ]
    assert (
        collect_sorted_tuples(
            jobs.benchmark_contamination(spark, get_data_dir("sf0.001")),
            "doc_id",
            "contaminated",
        )
        == expected
    )
