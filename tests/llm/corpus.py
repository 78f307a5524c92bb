"""Test data for the corpus operators. All words and texts are synthetic."""

import math
import os
import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.compare import get_data_dir, table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "document",
    "count",
    "size",
    "block",
    "tokens",
    "lines",
    "kept",
    "copies",
    "label",
    "fingerprint",
)


def words(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    return " ".join(words(seed, num_words, alphabet))


EDGE_CASE_DOCUMENTS = [
    (1, None, "aa", "web", None),
    (2, "", None, None, 0),
    (3, " \t\n\r\n", "aa", "web", -1),
    (4, "12 34 !", "aa", "books", 7),
    (5, generate_text(5, 40), "aa", "web", 200),
    (5, generate_text(5, 40), "aa", "web", 200),
    (6, generate_text(5, 40), "aa", "books", 200),
    (7, generate_text(7, 40, "qrstuvwxyzé"), "zz", None, 200),
    (7, "Ünï 𠀋\xa0CODE <|endoftext|>", None, "web", 24),
    (None, generate_text(8, 40), "aa", "web", 200),
    (-9, generate_text(9, 60_000), "aa", "books", 360_000),
]


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return table(spark, "doc_id bigint, text string", enumerate(texts))


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with nulls, blank and very long texts, duplicate rows and IDs, and conflicting column names."""
    return table(spark, DOCUMENT_SCHEMA, EDGE_CASE_DOCUMENTS).selectExpr(
        "*", *(f"'own' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def create_edge_case_embeddings(
    spark: SparkSession, valid_rows: list[tuple]
) -> DataFrame:
    """Create a DataFrame of (id, embedding, label) rows, adding invalid embeddings and conflicting column names."""
    invalid_embeddings = [
        None,
        *([1.0, value] for value in (None, math.nan, math.inf, -math.inf)),
    ]
    rows = [
        *valid_rows,
        *(
            (1000 * i, embedding, 0)
            for i, embedding in enumerate(invalid_embeddings, 1)
        ),
    ]
    conflicting_exprs = (
        f"'own' AS {name}"
        for name in ("vector", "block", "task", "rank", "score", "whitened", "node")
    )
    return table(
        spark, "vec_id bigint, embedding array<float>, label int", rows
    ).selectExpr("*", *conflicting_exprs)


def read_generated_table(name: str, scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(f"{get_data_dir(scale)}/{name}.parquet").to_pylist()


def get_tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def find_connected_components(vertices: list, edges: list[tuple]) -> dict:
    """Map each vertex to the smallest vertex in its connected component, computed by merging sets."""
    components = {vertex: {vertex} for vertex in vertices}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {vertex: min(component) for vertex, component in components.items()}
