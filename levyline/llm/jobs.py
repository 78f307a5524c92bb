"""Ready-to-run corpus jobs. Most take ``(spark, data_dir)`` and read from a directory of Parquet tables."""

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levyline.llm import (
    chat,
    decontamination,
    hard_negatives,
    language_id,
    line_dedup,
    mixing,
    neighbour_index,
    pivot_search,
    quality,
    simhash,
    token_output,
    url_filter,
    whitening,
)
from levyline.llm.training import is_held_out
from levyline.sources.scratch import materialize, new_folder, saved_alone
from levyline.sources.sizes import repartition_if_small
from levyline.sources.tables import table_path

TOKENIZER_FILENAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
QUALITY_THRESHOLD = 0.7


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a table from ``data_dir``, repartitioning it across the cores if it is too small to be split."""
    return repartition_if_small(spark.read.parquet(table_path(data_dir, table_name)))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that are exact or near duplicates of an earlier line in the corpus."""
    return line_dedup.drop_duplicate_lines(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark passage, even with some words replaced."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.flag_contamination(
        read_corpus_table(spark, data_dir), benchmark
    )


def packed_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token shards, then read back each document's location and checksum."""
    return write_and_verify_tokens(
        spark.read.parquet(table_path(data_dir, "documents")), output_dir, tokenizer_dir
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document, including repeats, in a mix using ``assign_round_robin_weights``."""
    docs = read_corpus_table(spark, data_dir)
    plan = mixing.plan_mix(docs, assign_round_robin_weights(docs))
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations, then parse them back and return checksums of each one's turns and loss mask."""
    return chat.compute_conversation_digests(chat.format_conversations(turns))


def url_verdicts(
    pages: DataFrame, labelled_urls: DataFrame, rules: Sequence[url_filter.Rule] = ()
) -> DataFrame:
    """Return each page's host, path, matching rule, and verdict from that rule or a model trained on the labels."""
    classified = url_filter.classify_urls(
        pages, url_filter.train_url_model(labelled_urls), rules
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model trained without the held-out labels."""
    docs = read_corpus_table(spark, data_dir)
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~is_held_out())
        .selectExpr("doc_id", "quality AS label")
    )
    metadata = [F.floor(F.log2("n_chars"))]
    score = quality.train_quality_model(docs, labels, metadata).score(
        F.col("text"), metadata
    )
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained without the held-out documents."""
    docs = read_corpus_table(spark, data_dir)
    prediction = learn_languages(docs).predict(F.col("text"))
    predictions_df = docs.select(
        "doc_id", is_held_out().alias("held_out"), prediction.alias("found")
    )
    return predictions_df.selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top ten other embeddings by inner product for each embedding whose id is a multiple of 100."""
    vectors = pivot_search.quantize(
        spark.read.parquet(table_path(data_dir, "embeddings"))
    )
    return pivot_search.search(
        pivot_search.build_pivot_table(vectors), vectors.filter("vec_id % 100 = 0")
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every embedding's ``whitened`` coordinate on each of the 32 leading principal components.

    Each row also has the vector count ``n``, the vector's exact ``deviation`` from the mean (null on bigint
    overflow), the component's ``explained`` variance ratio, and the ``identity_error`` of the result.
    """
    vectors = whitening.prepare_integer_vectors(
        spark.read.parquet(table_path(data_dir, "embeddings")), 64, offset=1_000_000
    )
    model = whitening.fit(vectors, max_components=32)
    whitened = materialize(
        vectors.select("vec_id", model.apply(F.col("vector")).alias("new")).select(
            "vec_id", "new.*"
        )
    )
    return whitened.selectExpr("vec_id", "deviation", "posexplode(whitened)").select(
        "vec_id",
        F.expr("pos + 1 AS component"),
        F.lit(model.count).cast("bigint").alias("n"),
        F.col("deviation").try_cast("bigint"),
        F.col("col").alias("whitened"),
        F.lit(model.explained)[F.col("pos")].alias("explained"),
        F.lit(whitening.identity_error(whitened)).alias("identity_error"),
    )


@saved_alone
def training_triples(embeddings: DataFrame) -> DataFrame:
    """Mine five positives, each with five hard negatives, per labelled embedding whose id is a multiple of 100."""
    vectors = hard_negatives.prepare_labelled_vectors(embeddings, scale=256)
    return hard_negatives.mine_hard_negatives(
        vectors.filter("vec_id % 100 = 0"), vectors
    )


@saved_alone
def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate cosine neighbours per embedding whose id is a multiple of 50, and report ``recall``."""
    vectors = neighbour_index.prepare_nonzero_vectors(
        spark.read.parquet(table_path(data_dir, "embeddings"))
    )
    index = neighbour_index.build_index(vectors)
    queries = vectors.filter("vec_id % 50 = 0")
    neighbours = materialize(neighbour_index.search(index, queries, k=5))
    return neighbours.withColumn(
        "recall", F.lit(neighbour_index.measure_recall(index, queries, neighbours, k=5))
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's hexadecimal fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = simhash.cluster_near_duplicates(read_corpus_table(spark, data_dir))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def learn_languages(docs: DataFrame) -> language_id.LanguageModel:
    """Train a language identification model on the documents that are not held out."""
    return language_id.train_language_model(docs.filter(~is_held_out()))


def assign_round_robin_weights(docs: DataFrame) -> DataFrame:
    """Assign weights 1, 2, 3, 1, ... to sources in code point order, nulls last. Ranking runs in a single task."""
    index_expr = "row_number() OVER (ORDER BY source NULLS LAST) - 1"
    return (
        docs.select("source")
        .distinct()
        .selectExpr("source", f"({index_expr}) % 3 + 1 AS weight")
    )


def write_and_verify_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token shards and read back each document's ``start``, ``n_tokens``, ``ids_crc32`` and shard file.

    ``output_dir`` defaults to a new directory under the shared checkpoint directory, and ``tokenizer_dir`` to the
    environment variable ``TOKENIZER_DIR``.
    """
    shard_dir = output_dir or new_folder(docs.sparkSession, "tokens")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME
    )
    token_output.write_tokens(docs, shard_dir, tokenizer_path, EOS_TOKEN_ID)
    tokens_df = token_output.read_tokens(docs.sparkSession, shard_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"), "shard_file"
    )
