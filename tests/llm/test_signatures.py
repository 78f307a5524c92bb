"""Test MinHash signatures against a reference that evaluates each permutation separately. All texts are synthetic."""

import random
import re

import pytest

from levyline.llm import line_dedup
from levyline.llm.signatures import BIN_BITS, BINS, bin_order, compute_minhashes
from tests.compare import collect_sorted_tuples
from tests.llm.corpus import documents, generate_text
from tests.sessions import session_settings

LINES = [
    "a",
    "short",
    "exactly8",
    "ha " * 90,
    "Grüße aus 東京 𠀋𠀋",
    *(generate_text(n, 3 * n) for n in range(1, 30)),
]
HUGE_METHOD_LIMIT = 8000


def brute_force_signatures(spark, num_permutations):
    shingles = [
        (line_id, line[start : start + 8].encode("utf-32-be"))
        for line_id, line in enumerate(LINES)
        for start in range(max(len(line) - 7, 1))
    ]
    shingles_df = spark.createDataFrame(shingles, "line_id int, shingle binary")
    hashed_rows = shingles_df.selectExpr(
        "line_id", "hash(shingle)", "hash(1, hash(shingle))"
    ).collect()

    def compute_minhash(rows, permutation):
        order = bin_order(permutation)
        hashes = [row[1 + permutation // BINS] for row in rows]
        return min(
            hashes,
            key=lambda value: (order.index((value + 2**31) >> 32 - BIN_BITS), value),
        )

    for line_id in range(len(LINES)):
        rows = [row for row in hashed_rows if row[0] == line_id]
        yield line_id, *(
            compute_minhash(rows, permutation)
            for permutation in range(num_permutations)
        )


@pytest.mark.parametrize("count", [1, 48, 64, 80])
def test_minhashes_match_brute_force_permutations(spark, count):
    lines = spark.createDataFrame(list(enumerate(LINES)), "line_id int, line string")
    assert sorted(
        collect_sorted_tuples(compute_minhashes(lines, ["line_id"], 8, count))
    ) == list(brute_force_signatures(spark, count))


def test_generated_code_stays_below_jit_method_size_limit(spark, capsys):
    lines = line_dedup._get_distinct_lines(documents(spark, LINES))
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        line_dedup._with_lsh_buckets(lines, line_dedup.MinHash()).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < HUGE_METHOD_LIMIT
