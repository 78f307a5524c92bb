"""Corpus pipeline that turns raw documents into packed training tokens.

Each stage reads the full output of the previous stage and writes its result as Parquet to the shared
checkpoint directory, so losing an executor only reruns tasks of the current stage. Each checkpoint is released
once the next is written. All stages except the last preserve the input columns, including extra ones.
Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from levyline.llm import decontamination, jobs, language_id, mixing, simhash
from levyline.sources.scratch import saved_alone


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with null text, no letters, or no language with a probability above 0.5.

    The model is trained on the documents' own ``lang`` labels. Without labels, no language can be identified.
    """
    return language_id.filter_by_language(docs, jobs.learn_languages(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with similar SimHash fingerprints, keeping the row with the smallest ID per group.

    Null and blank texts all hash to zero, so one of them is kept.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a passage from the benchmark in ``sf_dir``. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, jobs.read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times so that every source, including null, meets its target weight.

    Null texts count as zero words and are sampled at the average rate for their source.
    """
    return mixing.mix(docs, jobs.assign_round_robin_weights(docs))


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token shards and return each document copy's position and checksum. Null text encodes as EOS only."""
    return jobs.write_and_verify_tokens(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_output", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    return _run_stages(STAGES, spark, sf_dir)


@saved_alone
def _run_stages(stages: list, spark: SparkSession, sf_dir: str) -> DataFrame:
    *upstream_stages, (_, last_stage) = stages
    docs = (
        _run_stages(upstream_stages, spark, sf_dir)
        if upstream_stages
        else jobs.read_corpus_table(spark, sf_dir)
    )
    return last_stage(spark, docs, sf_dir)
