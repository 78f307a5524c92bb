"""The token shard file format: fixed-width bit packing, with block offsets for random access.

Shard layout (all values little-endian)::

    blocks           token ids of whole documents at ``bits`` bits each, LSB first, padded to a byte boundary
    block table      each block's token offset and byte offset, plus a final entry marking the end
    document table   each document's id, non-null flag and end token offset
    trailer          the lengths of both tables, ``bits`` and the magic bytes
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from levyline.llm.batches import batch_by_size, offsets

TOKEN_ID_DTYPE = np.dtype("<u4")
_MAGIC = b"LVTOK1"
_BLOCK_DTYPE = np.dtype([("first", "<i8"), ("offset", "<i8")])
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("end", "<i8")])
_TRAILER_DTYPE = np.dtype(
    [("blocks", "<i8"), ("documents", "<i8"), ("bits", "u1"), ("magic", "S6")]
)


def required_bit_width(max_id: int) -> int:
    """Return the minimum bit width that can represent every id up to and including ``max_id``."""
    return max(1, max_id.bit_length())


def pack(token_ids: np.ndarray, bit_width: int) -> bytes:
    """Pack token ids into ``bit_width`` bits each."""
    if len(token_ids) and required_bit_width(int(token_ids.max())) > bit_width:
        raise ValueError(f"The id {token_ids.max()} does not fit in {bit_width} bits")
    bit_matrix = np.unpackbits(
        token_ids.astype(TOKEN_ID_DTYPE, copy=False).view(np.uint8), bitorder="little"
    ).reshape(-1, 32)
    return np.packbits(bit_matrix[:, :bit_width], bitorder="little").tobytes()


def unpack(data: bytes, bit_width: int, count: int, skip_bits: int = 0) -> np.ndarray:
    """Unpack ``count`` token ids, starting at bit offset ``skip_bits``."""
    byte_windows = np.ndarray(len(data), "<i8", data + bytes(8), strides=1)
    bit_offsets = np.arange(skip_bits, skip_bits + count * bit_width, bit_width)
    return (
        byte_windows[bit_offsets >> 3] >> (bit_offsets & 7) & 2**bit_width - 1
    ).astype(TOKEN_ID_DTYPE)


def write_shard(
    stream: pa.NativeFile,
    documents: Iterable[tuple[int | None, np.ndarray]],
    bit_width: int,
    block_ids: int,
) -> tuple[int, int]:
    """Write ``(doc_id, token_ids)`` pairs in blocks of about ``block_ids`` tokens. Return document and token counts."""
    blocks = [(0, 0)]
    doc_table_chunks = [np.empty(0, _DOCUMENT_DTYPE)]
    for batch in batch_by_size(
        documents, block_ids, size=lambda document: len(document[1])
    ):
        token_offset, byte_offset = blocks[-1]
        doc_ids, token_arrays = zip(*batch, strict=True)
        ends = token_offset + offsets(map(len, token_arrays))[1:]
        doc_table_chunks.append(
            np.array(
                [
                    (doc_id or 0, doc_id is not None, end)
                    for doc_id, end in zip(doc_ids, ends)
                ],
                _DOCUMENT_DTYPE,
            )
        )
        blocks.append(
            (
                int(ends[-1]),
                byte_offset
                + stream.write(pack(np.concatenate(token_arrays), bit_width)),
            )
        )
    doc_table = np.concatenate(doc_table_chunks)
    for section in (
        np.array(blocks, _BLOCK_DTYPE),
        doc_table,
        np.array((len(blocks), len(doc_table), bit_width, _MAGIC), _TRAILER_DTYPE),
    ):
        stream.write(section.tobytes())
    return len(doc_table), blocks[-1][0]


class ShardReader:
    """A random-access reader for an open shard. It reads only the metadata and the requested byte ranges."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        trailer_offset = file.size() - _TRAILER_DTYPE.itemsize
        n_block_entries, n_documents, self.bits, magic = np.frombuffer(
            file.read_at(_TRAILER_DTYPE.itemsize, trailer_offset), _TRAILER_DTYPE
        ).item()
        if magic != _MAGIC:
            raise ValueError("Not a complete token shard")
        tables_size = (
            n_block_entries * _BLOCK_DTYPE.itemsize
            + n_documents * _DOCUMENT_DTYPE.itemsize
        )
        tables_buffer = file.read_at(tables_size, trailer_offset - tables_size)
        self._blocks = np.frombuffer(tables_buffer, _BLOCK_DTYPE, n_block_entries)
        doc_table = np.frombuffer(
            tables_buffer, _DOCUMENT_DTYPE, n_documents, self._blocks.nbytes
        )
        self.doc_ids = pa.array(doc_table["doc_id"].copy(), mask=~doc_table["has_id"])
        self.starts = np.concatenate([[0], doc_table["end"]])

    def ids(self, start: int, end: int) -> np.ndarray:
        """Read the token ids at offsets ``[start, end)``, which may span document and block boundaries."""
        if not 0 <= start <= end <= self.starts[-1]:
            raise IndexError(f"The shard has no ids from {start} to {end}")
        chunks = [np.empty(0, TOKEN_ID_DTYPE)]
        while start < end:
            block_index = (
                np.searchsorted(self._blocks["first"], start, side="right") - 1
            )
            token_offset, byte_offset = self._blocks[block_index].item()
            count = int(min(end, self._blocks["first"][block_index + 1]) - start)
            skip_bytes, skip_bits = divmod(int(start - token_offset) * self.bits, 8)
            data = self._file.read_at(
                (skip_bits + count * self.bits + 7) // 8, byte_offset + skip_bytes
            )
            chunks.append(unpack(data, self.bits, count, skip_bits))
            start += count
        return np.concatenate(chunks)

    def document(self, index: int) -> np.ndarray:
        """Read the token ids of the document at the given zero-based index in the shard."""
        return self.ids(self.starts[index], self.starts[index + 1])

    def blocks(self) -> Iterator[range]:
        """Return the range of document indices in each block."""
        bounds = np.searchsorted(self.starts, self._blocks["first"])
        return map(range, bounds[:-1], bounds[1:])
