"""Text utilities shared by the operators: document identity, word hashing and size-bounded batching."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakedock.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64,
    flatten_column,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)

BLOCK_BYTES = 4 << 20
BLOCK_ROWS = 1 << 15
# At this digest length, the probability of any collision among 10**11 texts is below one in ten million.
DIGEST_BYTES = 12
SPACE = ord(" ")

_ASCII_SEPARATORS_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else SPACE for byte in range(256)
)
# UTF-8 prefix and encoded length for Latin-1 symbols, general punctuation and CJK punctuation.
_WIDE_SEPARATORS = ((b"\xc2", 2), (b"\xe2\x80", 3), (b"\xe3\x80", 3))


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def sanitized_text() -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def text_bytes() -> Column:
    """Return the text column as raw bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")


def digest() -> Column:
    """Return a content hash to shuffle in place of the text. It also disambiguates duplicate or null ``doc_id``s."""
    return F.coalesce(
        F.unhex(F.substring(F.sha2(text_bytes(), 256), 1, 2 * DIGEST_BYTES)), F.lit(b"")
    ).alias("digest")


def is_same_document(left: DataFrame, right: DataFrame) -> Column:
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (
        left["digest"] == right["digest"]
    )


def slice_by_bytes(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield row slices of at most ``max_bytes``. A text over the limit gets its own slice."""
    _, offsets = flatten_column(texts)
    start = 0
    while start < len(texts):
        max_end = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        end = min(max(max_end, start + 1), start + BLOCK_ROWS)
        yield slice(start, end)
        start = end


def iter_blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a task's batches into blocks whose ``text`` is small enough to expand in memory."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], max_bytes):
            yield batch[row_slice]


def deduplicate_block(block: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the first row and the row count for each ``digest``. The block must be sorted by ``digest``."""
    run_starts = find_run_starts(flatten_column(block["digest"], f"S{DIGEST_BYTES}")[0])
    return block.take(run_starts), np.diff(run_starts, append=len(block))


def digest_hashes(block: pa.RecordBatch) -> np.ndarray:
    """Return a 64-bit hash of each row's text, taken from its ``digest``."""
    return sliding_uint64(flatten_column(block["digest"])[0])[::DIGEST_BYTES].copy()


def normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase each text, replace punctuation with spaces and append a space. Return the bytes and text offsets."""
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    data, offsets = flatten_column(
        pc.binary_join_element_wise(pc.utf8_lower(texts), empty, space)
    )
    buffer = bytearray(data).translate(_ASCII_SEPARATORS_TO_SPACE)
    data = np.frombuffer(buffer, np.uint8)
    for prefix, length in _WIDE_SEPARATORS:
        if prefix[0] in buffer:
            positions = np.flatnonzero(data == prefix[0])
            positions = positions[data[positions + len(prefix) - 1] == prefix[-1]]
            data[positions[:, None] + np.arange(length)] = SPACE
    return data, offsets


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word after ``normalize_texts``, and the word offsets of each text."""
    data, offsets = normalize_texts(texts)
    boundaries = np.flatnonzero(np.diff(data != SPACE, prepend=False))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    windows = sliding_uint64(data)

    def read_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return windows[positions] << (64 - 8 * np.minimum(remaining, 8)).astype(
            np.uint64
        )

    hashes = mix64(read_chunks(starts, lengths))
    long_words = np.flatnonzero(lengths > 8)
    num_tail_chunks = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, num_tail_chunks)
    chunk_offsets = 8 * concat_ranges(1, num_tail_chunks)
    tail_hashes = mix64(
        read_chunks(starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets)
        + chunk_offsets.astype(np.uint64) * GOLDEN_GAMMA
    )
    hashes[long_words] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(num_tail_chunks)[:-1]
    )
    return hashes, np.searchsorted(starts, offsets)


def hash_ngrams(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a hash for each complete n-gram of ``width`` consecutive words."""
    num_ngrams = max(len(word_hashes) - width + 1, 0)
    ngram_hashes = word_hashes[:num_ngrams].copy()
    for offset in range(1, width):
        ngram_hashes *= GOLDEN_GAMMA
        ngram_hashes += word_hashes[offset : offset + num_ngrams]
    return ngram_hashes
