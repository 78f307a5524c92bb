"""Test that jobs that write intermediate copies of the embeddings leave only their result in the shared folder."""

import pytest

from levyline.llm import jobs
from levyline.sources import filesystem, scratch
from tests.compare import get_data_dir


def training_triples(spark, data_dir):
    return jobs.training_triples(jobs.read_corpus_table(spark, data_dir, "embeddings"))


@pytest.mark.parametrize("job", [jobs.approximate_neighbours, training_triples])
def test_job_cleans_up_intermediate_tables(spark, job):
    def list_scratch_folders():
        return set(
            filesystem.list_children(
                spark, f"{scratch.get_shared_folder(spark)}/levyline"
            )
        )

    folders_before = list_scratch_folders()
    result = job(spark, get_data_dir("sf0.001"))
    assert len(list_scratch_folders() - folders_before) == 1 and result.count() > 0
