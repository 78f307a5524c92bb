"""Tests that each pipeline stage processes the previous stage's output. All texts are synthetic."""

import corpus_pipeline
from levyline.sources.scratch import materialize
from tests.compare import table, collect_sorted_tuples
from tests.llm.corpus import create_edge_case_documents, generate_text


def write_benchmark(spark, data_dir, *texts):
    table(spark, "item_id bigint, text string", enumerate(texts)).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


def test_chained_stages_filter_and_resample_edge_case_rows(spark, tmp_path):
    write_benchmark(spark, tmp_path, generate_text(9, 20))
    docs_df = create_edge_case_documents(spark)
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == create_edge_case_documents(spark).columns
        docs_df = results[name] = materialize(stage(spark, docs_df, str(tmp_path)))
    ids_by_stage = {
        name: [doc_id for (doc_id,) in collect_sorted_tuples(df, "doc_id")]
        for name, df in results.items()
    }
    assert ids_by_stage["language_id"] == [None, -9, 5, 5, 6, 7, 7]
    assert ids_by_stage["simhash_near_dedup"] == [None, -9, 5, 7, 7]
    assert ids_by_stage["decontamination"] == [None, 5, 7, 7]
    # Expected row counts from the mixing weights: 2.05 for the one null-source document, 1.48 across the three web ones.
    source_counts = dict(
        collect_sorted_tuples(results["source_mixing"].groupBy("source").count())
    )
    assert (
        source_counts.keys() == {None, "web"}
        and source_counts[None] in (2, 3)
        and source_counts["web"] in (1, 2)
    )
    assert ids_by_stage["token_output"] == ids_by_stage["source_mixing"]


def test_downstream_stages_handle_null_and_blank_texts(spark, tmp_path):
    write_benchmark(spark, tmp_path, generate_text(9, 20))
    docs_df = create_edge_case_documents(spark).filter("doc_id IN (1, 3, 5)")
    results = {
        name: stage(spark, docs_df, str(tmp_path))
        for name, stage in corpus_pipeline.STAGES[1:]
    }
    ids_by_stage = {
        name: [doc_id for (doc_id,) in collect_sorted_tuples(df, "doc_id")]
        for name, df in results.items()
    }
    assert ids_by_stage == dict.fromkeys(results, [1, 3, 5, 5]) | {
        "simhash_near_dedup": [1, 5]
    }
    assert collect_sorted_tuples(
        results["token_output"].filter("doc_id = 1"), "start", "n_tokens"
    ) == [(0, 1)]


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    write_benchmark(spark, tmp_path)
    create_edge_case_documents(spark).limit(0).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
