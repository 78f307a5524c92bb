"""Format conversations as training text with a loss mask, validated by round-trip parsing."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from levyline.llm.batches import batch_by_size
from levyline.llm.chat_template import ChatTemplate
from levyline.llm.joins import fits_broadcast
from levyline.sources.scratch import materialize

_FORMATTED_SCHEMA = (
    "conv_id bigint, stretch bigint, piece bigint, whole boolean, text string, "
    "loss_spans array<struct<start bigint, end bigint>>"
)
_DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint"
)
_BATCH_CHARS = 4 << 20
_BATCH_ROWS = 4096


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    target_role: str = "assistant",
    max_turns: int = 256,
) -> DataFrame:
    """Render ``(conv_id, turn, role, text)`` rows as formatted ``text``, with ``loss_spans`` for ``target_role``.

    Spans are zero-based, end-exclusive code point offsets. A conversation whose turns are numbered from 0 to
    below ``max_turns`` produces one row. Longer conversations are split across tasks into chunks of at most
    ``max_turns`` turns, one row each, ordered by ``stretch`` (nulls last) and ``piece``. A row flagged ``whole``
    is guaranteed to be the only row for its conversation.

    A null role or text is treated as empty, and null IDs are grouped into one conversation. Turns with a null
    number sort last, and turns with duplicate numbers are all kept, ordered by role and text. Other columns are
    dropped, and empty input produces no rows.
    """

    def render_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for (conv_id, turn_bucket, is_single_bucket), group in groupby(
            rows, itemgetter("conv_id", "stretch", "alone")
        ):
            for chunk_index, chunk_turns in enumerate(
                batched(map(itemgetter("role", "text"), group), max_turns)
            ):
                text = template.render(chunk_turns)
                spans = [
                    (turn.start, turn.end)
                    for turn in template.parse(text)
                    if turn.role == target_role
                ]
                chunk_key = {
                    "conv_id": conv_id,
                    "stretch": turn_bucket,
                    "piece": chunk_index,
                }
                is_complete = (
                    is_single_bucket
                    and not chunk_index
                    and len(chunk_turns) < max_turns
                )
                yield chunk_key | {
                    "whole": is_complete,
                    "text": text,
                    "loss_spans": spans,
                }

    sorted_df = (
        turns.selectExpr(
            "conv_id",
            "turn",
            "coalesce(role, '') AS role",
            "coalesce(text, '') AS text",
        )
        .withColumn("stretch", F.expr(f"turn DIV {max_turns}"))
        .transform(_flag_single_chunk_conversations)
        .repartition("conv_id", "stretch")
        .sortWithinPartitions("conv_id", "stretch", "turn", "role", "text")
    )
    return _map_partitions(
        sorted_df,
        lambda rows: batch_by_size(
            render_partition(rows), _BATCH_CHARS, lambda r: len(r["text"])
        ),
        _FORMATTED_SCHEMA,
    )


def compute_conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute checksums of the training content in formatted conversations, for auditing against the source.

    ``turns_sha256`` covers each parsed turn's role and text, both newline-terminated. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text in the loss spans. Conversations flagged ``whole`` are hashed map-side.
    Only the text of the others is shuffled, and each is streamed through its task one chunk at a time.
    """

    def digest_map_side(rows: Iterator[dict]) -> Iterator[list[dict]]:
        mapped_rows = (
            (
                {"conv_id": r["conv_id"], "digest": _compute_digest([r], template)}
                if r["whole"]
                else r
            )
            for r in rows
        )
        return batch_by_size(
            mapped_rows,
            _BATCH_CHARS,
            lambda row: _BATCH_CHARS // _BATCH_ROWS + len(row.get("text", "")),
        )

    def digest_reduce_side(rows: Iterator[dict]) -> Iterator[dict]:
        for (conv_id, precomputed_digest), chunks in groupby(
            rows, itemgetter("conv_id", "digest")
        ):
            yield (precomputed_digest or _compute_digest(chunks, template)) | {
                "conv_id": conv_id
            }

    sorted_df = (
        _map_partitions(
            formatted_df,
            digest_map_side,
            f"{_FORMATTED_SCHEMA}, digest struct<{_DIGEST_SCHEMA}>",
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.asc_nulls_last("stretch"), "piece")
    )
    return _map_partitions(
        sorted_df,
        lambda rows: batched(digest_reduce_side(rows), _BATCH_ROWS),
        _DIGEST_SCHEMA,
    )


def _flag_single_chunk_conversations(turns: DataFrame) -> DataFrame:
    """Set ``alone`` for conversations that lie entirely in ``stretch`` 0, provided the other IDs can be broadcast."""
    long_ids_df = materialize(
        turns.where("NOT stretch <=> 0")
        .selectExpr("struct(conv_id) AS longer")
        .distinct()
    )
    if not fits_broadcast(long_ids_df):
        return turns.withColumn("alone", F.lit(False))
    joined_df = turns.join(
        F.broadcast(long_ids_df), F.expr("struct(conv_id) = longer"), "left"
    )
    return joined_df.selectExpr(*turns.columns, "longer IS NULL AS alone")


def _compute_digest(chunks: Iterable[dict], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for chunk in chunks:
        counts["formatted_chars"] += len(chunk["text"])
        for turn in template.parse(chunk["text"]):
            counts["n_turns"] += 1
            turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
        for span in chunk["loss_spans"]:
            text = template.unescape(chunk["text"][span["start"] : span["end"]])
            counts["loss_chars"] += len(text)
            loss_hash.update(text.encode())
    return counts | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _map_partitions(df: DataFrame, partition_func, schema_ddl: str) -> DataFrame:
    """Pass each partition's rows to a function that yields batches of output rows."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for output_rows in partition_func(
            row for batch in batches for row in batch.to_pylist()
        ):
            yield pa.RecordBatch.from_pylist(list(output_rows), arrow_schema)

    return df.mapInArrow(process_partition, schema)
