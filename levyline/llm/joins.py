"""Shared join helpers for the operators, including joining per-document results back to their documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levyline.operators.skew import salted_lookup_join

BROADCAST_BYTES_SETTING = "spark.levyline.llm.broadcastBytes"
_BROADCAST_BYTES = 32 << 20
_ROW_BYTES = 64


def document_key() -> Column:
    """Build the ``document`` join key, which identifies rows by id and text and sorts by id with nulls last.

    Unlike the id, the key is never null. Rows share a key only if both id and text match.
    """
    return F.expr(
        "struct(doc_id IS NULL AS unnamed, doc_id, xxhash64(text) AS text_hash) AS document"
    )


def attach(
    docs: DataFrame, results_df: DataFrame, payload_bytes: str = "0", column: str = "*"
) -> DataFrame:
    """Left-join documents to the materialized ``results_df`` on the document key.

    All document columns, or just the given ``column``, are nested in the ``row`` struct to avoid name collisions.
    """
    keyed_docs = docs.select(F.struct(column).alias("row"), document_key())
    return keyed_docs.join(
        broadcast_if_small(results_df, payload_bytes), "document", "left"
    )


def broadcast_if_small(df: DataFrame, payload_bytes: str = "0") -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its measured size is within the threshold."""
    return F.broadcast(df) if fits_broadcast(df, payload_bytes) else df


def join_lookup_table(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    spread: str,
    payload_bytes: str = "0",
) -> DataFrame:
    """Left-join a materialized lookup table with unique keys. Broadcast it if it fits; otherwise salt skewed keys."""
    if fits_broadcast(lookup_df, payload_bytes):
        return df.join(F.broadcast(lookup_df), join_key, "left")
    return salted_lookup_join(df, lookup_df, [join_key], [spread])


def fits_broadcast(df: DataFrame, payload_bytes: str = "0") -> bool:
    """Return whether the measured size of ``df`` is within the broadcast threshold.

    ``payload_bytes`` is a SQL expression for the size of a row's strings and arrays.
    """
    threshold_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(_BROADCAST_BYTES))
    )
    return (
        df.selectExpr(f"sum({_ROW_BYTES}L + {payload_bytes})").first()[0] or 0
    ) <= threshold_bytes
