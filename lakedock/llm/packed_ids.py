"""A bit-packed file format for token ids, using the minimum bit width for the vocabulary.

All values are little-endian, and all except the token ids and null flags are 64-bit integers::

    blocks        token ids of whole documents, ``width`` bits each, LSB first; blocks are byte-aligned
    offsets       byte offset of each block, followed by the end offset of the last block
    block_firsts  token offset of each block, followed by the total token count
    starts        token offset of each document, followed by the total token count
    doc_ids       each document's id
    null_mask     one byte per document: 1 if its id is null
    footer        width, number of blocks, number of documents, and MAGIC

Since the width is fixed, the block offsets allow random access to any token id.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa

from lakedock.llm.arrays import sliding_uint64, lengths_to_offsets

MAGIC = b"PACKIDS1"
_FOOTER_FORMAT = "<3q8s"


def required_bit_width(vocabulary_size: int) -> int:
    """Return the minimum number of bits needed to store any id below ``vocabulary_size``."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack(ids: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack ids into bytes. Eight ids fill ``width`` bytes, so each lane has the same shift in every group."""
    if not 1 <= width <= 32 or int(ids.max(initial=0)) >> width:
        raise ValueError(
            f"ids do not fit in {width} bits, or that is not between 1 and 32"
        )
    groups = np.pad(ids, (0, -len(ids) % 8)).reshape(-1, 8)
    packed = np.zeros((len(groups), width), np.uint8)
    for lane in range(8):
        first_byte, shift = divmod(lane * width, 8)
        shifted = groups[:, lane].astype(np.uint64) << shift
        for byte in range((shift + width + 7) // 8):
            packed[:, first_byte + byte] |= (shifted >> 8 * byte).astype(np.uint8)
    return packed.ravel()[: (len(ids) * width + 7) // 8]


def unpack(data: np.ndarray, width: int, count: int, bit_offset: int = 0) -> np.ndarray:
    """Unpack ``count`` ids from ``data``, starting at ``bit_offset``."""
    integers = sliding_uint64(data)
    ids = np.empty(count, "<u4")
    for lane in range(min(8, count)):
        first_byte, shift = divmod(bit_offset + lane * width, 8)
        ids[lane::8] = (integers[first_byte::width][: len(ids[lane::8])] >> shift) & (
            (1 << width) - 1
        )
    return ids


class PackedWriter:
    """Streams blocks to a file. Only the index is held in memory."""

    def __init__(self, sink: pa.NativeFile, width: int):
        self._sink, self._width = sink, width
        self._block_bytes: list[int] = []
        self._lengths: list[np.ndarray] = []
        self._doc_ids: list[pa.Array] = []

    def add_block(
        self, doc_ids: pa.Array, token_ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        self._block_bytes.append(self._sink.write(pack(token_ids, self._width)))
        self._lengths.append(lengths)
        # Copy the document ids so they don't keep the whole batch's text in memory.
        self._doc_ids.append(pa.concat_arrays([doc_ids]))

    def finish(self) -> tuple[int, int]:
        """Write the index and footer, and return the document and token counts."""
        doc_ids = pa.concat_arrays(self._doc_ids)
        starts = lengths_to_offsets(np.concatenate(self._lengths))
        self._sink.write(lengths_to_offsets(np.array(self._block_bytes)))
        self._sink.write(
            lengths_to_offsets(np.array([lengths.sum() for lengths in self._lengths]))
        )
        self._sink.write(starts)
        self._sink.write(doc_ids.fill_null(0).to_numpy())
        self._sink.write(
            doc_ids.is_null().to_numpy(zero_copy_only=False).view(np.uint8)
        )
        self._sink.write(
            struct.pack(
                _FOOTER_FORMAT, self._width, len(self._lengths), len(doc_ids), MAGIC
            )
        )
        return len(doc_ids), int(starts[-1])


class PackedReader:
    """Provides random access to an open file. Only the index and the requested bytes are read."""

    def __init__(self, source: pa.NativeFile):
        footer_size = struct.calcsize(_FOOTER_FORMAT)
        index_end = source.size() - footer_size
        if index_end < 0 or not (
            footer := source.read_at(footer_size, index_end)
        ).endswith(MAGIC):
            raise ValueError("this is not a complete file of packed ids")
        self.width, num_blocks, num_docs, _ = struct.unpack(_FOOTER_FORMAT, footer)
        ends = np.cumsum(
            [
                8 * (num_blocks + 1),
                8 * (num_blocks + 1),
                8 * (num_docs + 1),
                8 * num_docs,
                num_docs,
            ]
        )
        *sections, null_mask = np.split(
            np.frombuffer(source.read_at(ends[-1], index_end - ends[-1]), np.uint8),
            ends[:-1],
        )
        self._source = source
        self._offsets, self.block_firsts, self.starts, doc_ids = (
            section.view("<i8") for section in sections
        )
        self.doc_ids = pa.array(doc_ids, mask=null_mask.view(bool))

    def ids(self, start: int, end: int) -> np.ndarray:
        """Read the token ids from position ``start`` to ``end`` (exclusive)."""
        if not 0 <= start <= end <= self.starts[-1]:
            raise IndexError(
                f"the file has {self.starts[-1]} ids, not {start} to {end}"
            )
        parts = [np.zeros(0, "<u4")]
        while start < end:
            block = np.searchsorted(self.block_firsts, start, "right") - 1
            count = int(min(end, self.block_firsts[block + 1]) - start)
            byte_offset, bit_offset = divmod(
                int(start - self.block_firsts[block]) * self.width, 8
            )
            data = self._source.read_at(
                (bit_offset + count * self.width + 7) // 8,
                self._offsets[block] + byte_offset,
            )
            parts.append(
                unpack(np.frombuffer(data, np.uint8), self.width, count, bit_offset)
            )
            start += count
        return np.concatenate(parts)

    def document(self, index: int) -> np.ndarray:
        """Read the token ids of the document at the given zero-based index."""
        return self.ids(self.starts[index], self.starts[index + 1])
