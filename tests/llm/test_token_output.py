"""Test token shards against tokenizing each text without splitting it. All texts are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from levyline.llm import jobs, token_output, token_shards
from tests.compare import get_data_dir, collect_dicts, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    read_generated_table,
    create_edge_case_documents,
    get_tokenizer_path,
)


@pytest.mark.parametrize("bits", [1, 7, 15, 16, 17, 32])
def test_shard_ranges_round_trip_at_any_bit_width(bits):
    rng = np.random.default_rng(bits)
    doc_tokens = [
        rng.integers(2**bits, size=rng.integers(1, 30), dtype=np.uint32)
        for _ in range(40)
    ]
    stream = pa.BufferOutputStream()
    ids = np.concatenate(doc_tokens)
    assert token_shards.write_shard(
        stream, enumerate(doc_tokens), bits, block_ids=50
    ) == (40, len(ids))
    assert len(token_shards.pack(ids, bits)) == -(-len(ids) * bits // 8)
    reader = token_shards.ShardReader(pa.BufferReader(stream.getvalue()))
    for start, end in np.sort(rng.integers(len(ids) + 1, size=(50, 2))):
        assert np.array_equal(reader.ids(start, end), ids[start:end])
    assert all(
        np.array_equal(reader.document(doc_index), doc_tokens[doc_index])
        for block in reader.blocks()
        for doc_index in block
    )


def test_rejects_out_of_range_token_id_and_truncated_shard():
    with pytest.raises(ValueError, match="does not fit"):
        token_shards.pack(np.array([8]), 3)
    with pytest.raises(ValueError, match="Not a complete"):
        token_shards.ShardReader(pa.BufferReader(bytes(100)))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer_on_edge_case_texts(spark, tmp_path, name):
    texts = ["It's  ΟΔΟΣ, it 's\n\n", "e \u0301 e\u0301.", "a\x1cb\x85c\u3000d\x00"]
    texts += ["x<|endoftext|>. <|ENDOFTEXT|>", "A., a'S."]
    texts.append(
        " ".join(f"a{char}b {char}A,. {char}!" for char in map(chr, range(0x180)))
    )
    token_output.write_tokens(
        documents(spark, texts),
        str(tmp_path),
        get_tokenizer_path(name),
        end_id=70_000,
        block_ids=9,
    )
    stored = collect_sorted_tuples(
        token_output.read_tokens(spark, str(tmp_path)), "doc_id", "ids"
    )
    encodings = Tokenizer.from_file(get_tokenizer_path(name)).encode_batch(
        texts, add_special_tokens=False
    )
    assert [list(np.frombuffer(ids, "<u4")) for _, ids in stored] == [
        [*encoding.ids, 70_000] for encoding in encodings
    ]
    with pytest.raises(FileExistsError):
        token_output.write_tokens(
            documents(spark, texts), str(tmp_path), get_tokenizer_path(name), end_id=1
        )


def test_writes_all_edge_case_rows_in_doc_id_order(spark):
    stored = sorted(
        collect_dicts(jobs.write_and_verify_tokens(create_edge_case_documents(spark))),
        key=lambda row: row["start"],
    )
    assert [row["doc_id"] for row in stored] == [
        *sorted(row[0] for row in EDGE_CASE_DOCUMENTS if row[0]),
        None,
    ]
    assert [row["n_tokens"] for row in stored[1:4]] == [1, 1, 1]
    assert jobs.write_and_verify_tokens(documents(spark, [])).isEmpty()


def test_job_reports_offsets_and_checksums_for_all_documents(spark):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(jobs.TOKENIZER_FILENAME))
    expected = []
    offset = 0
    for doc in sorted(
        read_generated_table("documents", "sf0.01"), key=lambda doc: doc["doc_id"]
    ):
        ids = np.array(
            [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 1], "<u4"
        )
        expected.append((doc["doc_id"], offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert (
        collect_sorted_tuples(
            jobs.packed_tokens(spark, get_data_dir("sf0.01")).drop("shard_file")
        )
        == expected
    )
