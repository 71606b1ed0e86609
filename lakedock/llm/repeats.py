"""Exact substring deduplication: remove every passage that occurs more than once, using suffix arrays.

A window is the ``length`` bytes starting at a given position. Its anchor (minimizer) is the minimum hash of the
shorter substrings inside it, so identical windows have the same anchor and consecutive windows usually share one.
Partitioning by anchor therefore distributes the corpus's suffixes across tasks while co-locating possible matches.

1. Count the anchors. A window whose anchor occurs only once cannot be a duplicate and is not sorted.
2. Shuffle each remaining run of windows by anchor, as one contiguous byte segment.
3. In each task, sort the segments' suffixes with ``suffix_array`` and compare adjacent suffixes byte by byte.

Hashes only determine a window's partition, never whether it is removed. Identical anchors and segments are combined
map-side before each shuffle, so even a passage found in a third of the documents is sent to its task once per batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakedock.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_column,
    sliding_uint64,
    flatten_column,
    lookup_sorted,
    merge_spans,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    rebatch_by_key,
)
from lakedock.llm.scratch import workspace
from lakedock.llm.suffix_array import SuffixSorter
from lakedock.llm.texts import (
    iter_blocks,
    digest,
    digest_hashes,
    doc_id,
    text_bytes,
    deduplicate_block,
)
from lakedock.session import checkpoint

# Limit the number of skewed anchors to split, since the list is sent to every task.
MAX_SKEWED_ANCHORS = 1 << 20

_COMBINED_BYTES = 24 << 20
_TILE_WINDOWS = 1 << 15
_CHUNK_RUNS = 1 << 18
_CHUNK_SEGMENTS = 1 << 15
_SORTED_BYTES = 1 << 18

# A span is a range [start, end) of window positions in a text, packed as start * 2**32 + end.
_SHUFFLE_SCHEMA = "key long, digest binary, span long, is_repeated boolean"


class _WindowRuns(NamedTuple):
    """Runs of consecutive windows with the same key, stored as byte offsets into a batch."""

    starts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray

    def take(self, selection: np.ndarray) -> _WindowRuns:
        return _WindowRuns(*(values[selection] for values in self))


@dataclass(frozen=True)
class _Windows:
    """Assigns each window a shuffle key: its anchor or, if the anchor is skewed, a hash of the whole window."""

    length: int
    crowded: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))

    def runs(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[_WindowRuns]:
        """Yield window runs in chunks of bounded size, skipping windows that cross a text boundary."""
        stops = np.maximum(offsets[1:] - self.length + 1, offsets[:-1])
        boundaries, num_windows, buffer = (
            np.union1d(offsets, stops),
            len(data) - self.length + 1,
            [],
        )
        for base in range(0, num_windows, _TILE_WINDOWS):
            keys, is_run_start = self._keys(
                data[base : base + _TILE_WINDOWS + self.length - 1]
            )
            is_run_start[
                boundaries[
                    slice(*np.searchsorted(boundaries, [base, base + len(keys)]))
                ]
                - base
            ] = True
            starts = np.flatnonzero(is_run_start)
            runs = _WindowRuns(
                base + starts, base + np.append(starts[1:], len(keys)), keys[starts]
            )
            buffer.append(runs.take(runs.starts < stops[_row_at(offsets, runs.starts)]))
            if (
                base + _TILE_WINDOWS >= num_windows
                or sum(len(runs.keys) for runs in buffer) >= _CHUNK_RUNS
            ):
                yield _WindowRuns(*map(np.concatenate, zip(*buffer)))
                buffer = []

    def _keys(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's key and a mask of the windows that start a run."""
        hashes = mix64(sliding_uint64(data)[:-7].copy())
        size = 8
        while 4 * size <= self.length:
            hashes = hashes[:-size] * (GOLDEN_GAMMA + np.uint64(size)) + hashes[size:]
            size = 2 * size
        keys = hashes
        covered = 1
        hashes_per_window = self.length - size + 1
        while step := min(covered, hashes_per_window - covered):
            keys = np.minimum(keys[:-step], keys[step:])
            covered = covered + step
        # A run also ends when its anchor leaves the window, so it never contains two identical windows.
        is_run_start = np.concatenate(
            [[True], (keys[1:] != keys[:-1]) | (keys == hashes[: len(keys)])[:-1]]
        )

        starts = np.flatnonzero(is_run_start)
        is_skewed, _ = lookup_sorted(self.crowded, keys[starts])
        skewed_windows = concat_ranges(
            starts[is_skewed], np.diff(starts, append=len(keys))[is_skewed]
        )
        for offset in (*range(0, hashes_per_window, size), hashes_per_window - 1):
            keys[skewed_windows] = (
                keys[skewed_windows] * GOLDEN_GAMMA + hashes[skewed_windows + offset]
            )
        is_run_start[skewed_windows] = True
        return keys, is_run_start


def remove_repeats(
    docs: DataFrame,
    length: int = 200,
    sample: float = 0.01,
    max_stretches: int = 50_000,
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that also occurs elsewhere in the corpus.

    Returns one row per input row: doc_id, n_bytes, ``spans`` (the maximal removed byte ranges, end exclusive) and
    ``kept`` (the remaining bytes, which may be cut mid-character). Substrings never cross document boundaries, but
    may overlap or occur in the same document. Matching uses the original input, and all occurrences are removed.

    Null text is treated as empty, and text shorter than ``length`` is unchanged. Ids are not used for matching, so
    null ids pass through and duplicate rows count as repeated text. Other columns are ignored, and empty input
    returns no rows.

    An anchor with more than ``max_stretches`` distinct segments, estimated from a ``sample`` fraction of the rows,
    is treated as skewed and split across tasks. This only affects partitioning, not the result.
    """
    if length < 16:
        raise ValueError("length must be at least 16")
    texts = docs.select(text_bytes(), digest()).filter(F.octet_length("text") >= length)
    windows = _Windows(
        length,
        _find_skewed_anchors(
            docs.sample(sample, seed=0), length, sample * max_stretches
        ),
    )

    def emit_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches):
            for runs in windows.runs(batch.data, batch.offsets):
                yield batch.combined(runs, pa.array(runs.keys)).drop_columns("text")

    def emit_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches):
            bounds = np.column_stack(
                merge_spans(*_unpack_spans(batch.rows, batch.offsets))
            ).ravel()
            for runs in windows.runs(batch.data, batch.offsets):
                yield from batch.stretches(
                    runs.take(np.searchsorted(bounds, runs.starts, "right") % 2 == 1),
                    length,
                )

    def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segments in rebatch_by_key(iter_blocks(batches, _SORTED_BYTES), "key"):
            yield _find_repeated_windows(segments, length)

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_remove_windows(block, length) for block in iter_blocks(batches))

    # Sorting within partitions makes duplicates adjacent and ensures that a retried task combines the same rows.
    with workspace(docs.sparkSession) as materialize:
        anchors = texts.sortWithinPartitions("digest").mapInArrow(
            emit_anchors, _SHUFFLE_SCHEMA
        )
        anchors = anchors.withColumn(
            "times", F.count("*").over(Window.partitionBy("key"))
        )
        recurring = anchors.filter("is_repeated OR times > 1")
        candidates = texts.join(
            materialize(_group_spans_by_text(recurring)), "digest"
        ).sortWithinPartitions("digest")
        segments = (
            candidates.mapInArrow(emit_segments, f"{_SHUFFLE_SCHEMA}, text binary")
            .repartition("key")
            .sortWithinPartitions("key")
        )
        repeated = checkpoint(
            materialize(
                _group_spans_by_text(
                    segments.mapInArrow(find_repeats, "digest binary, span long")
                )
            )
        )
    annotated = (
        docs.select(doc_id(), text_bytes(), digest())
        .join(repeated, "digest", "left")
        .drop("digest")
    )
    return annotated.mapInArrow(
        remove_spans,
        "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary",
    )


class _TextBatch:
    """Holds the distinct texts of a batch. The batch must be sorted by digest."""

    def __init__(self, batch: pa.RecordBatch):
        self.rows, self._copies = deduplicate_block(batch)
        self.data, self.offsets = flatten_column(self.rows["text"])

    def combined(self, runs: _WindowRuns, contents: pa.Array) -> pa.RecordBatch:
        """Combine runs with identical contents before the shuffle.

        Only the first keeps its key. The rest are known duplicates and can go to any partition.
        """
        codes = contents.dictionary_encode().indices.to_numpy()
        is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
        counts = np.bincount(codes, self._copies[_row_at(self.offsets, runs.starts)])
        starts, ends = merge_spans(runs.starts[~is_first], runs.ends[~is_first])
        scatter_keys = mix64(
            digest_hashes(self.rows)[_row_at(self.offsets, starts)]
            + starts.astype(np.uint64)
        )
        output_runs = _WindowRuns(
            *map(np.concatenate, zip(runs.take(is_first), (starts, ends, scatter_keys)))
        )
        row = _row_at(self.offsets, output_runs.starts)
        columns = {
            "key": output_runs.keys.view(np.int64),
            "digest": self.rows["digest"].take(row),
            "span": _pack_spans(
                output_runs.starts - self.offsets[row],
                output_runs.ends - self.offsets[row],
            ),
            "is_repeated": np.concatenate([counts > 1, np.ones(len(starts), bool)]),
            "text": pa.concat_arrays(
                [contents.filter(is_first), pa.nulls(len(starts), contents.type)]
            ),
        }
        return pa.record_batch(columns)

    def stretches(self, runs: _WindowRuns, length: int) -> Iterator[pa.RecordBatch]:
        data = memoryview(self.data)
        key_order = np.argsort(runs.keys, kind="stable")
        for chunk_start in range(0, len(key_order), _CHUNK_SEGMENTS):
            chunk = runs.take(key_order[chunk_start : chunk_start + _CHUNK_SEGMENTS])
            spans = zip(chunk.starts.tolist(), (chunk.ends + length - 1).tolist())
            texts = [bytes(data[start:end]) for start, end in spans]
            yield self.combined(chunk, pa.array(texts, pa.binary()))


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[_TextBatch]:
    """Coalesce small batches, since combining more text at once reduces shuffle volume for frequent passages."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(part.nbytes for part in buffer) >= _COMBINED_BYTES:
            yield _TextBatch(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _TextBatch(pa.concat_batches(buffer))


def _find_skewed_anchors(docs: DataFrame, length: int, threshold: float) -> np.ndarray:
    def emit_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches):
            for runs in _Windows(length).runs(batch.data, batch.offsets):
                yield from batch.stretches(runs, length)

    texts = docs.select(text_bytes(), digest()).sortWithinPartitions("digest")
    segments = texts.mapInArrow(
        emit_segments, f"{_SHUFFLE_SCHEMA}, text binary"
    ).groupBy("key")
    skewed_keys = segments.agg(
        F.count_distinct(F.xxhash64("text")).alias("size")
    ).filter(F.col("size") > threshold)
    top_keys = (
        skewed_keys.orderBy(F.desc("size"), "key").limit(MAX_SKEWED_ANCHORS).toArrow()
    )
    return np.sort(top_keys["key"].to_numpy().view(np.uint64))


def _find_repeated_windows(segments: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Sort the suffixes of the distinct segments and return the spans of windows that occur more than once."""
    non_null_rows = np.flatnonzero(segments["text"].is_valid())
    encoded = segments["text"].take(non_null_rows).dictionary_encode()
    codes, (data, offsets) = encoded.indices.to_numpy(), flatten_column(
        encoded.dictionary
    )
    repeated = SuffixSorter(data).repeated(
        concat_ranges(offsets[:-1], np.diff(offsets) - length + 1), length
    )

    is_duplicate = segments["is_repeated"].to_numpy(zero_copy_only=False)
    is_duplicate[non_null_rows] |= np.bincount(codes)[codes] > 1
    spans, (starts, ends) = segments["span"].to_numpy(), merge_spans(
        repeated, repeated + 1
    )
    code = _row_at(offsets, starts)
    row = non_null_rows[np.unique(codes, return_index=True)[1]][code]
    shift = (spans[row] >> 32) - offsets[code]
    matched_spans = np.concatenate(
        [
            spans[is_duplicate],
            _pack_spans(starts + shift, ends + shift)[~is_duplicate[row]],
        ]
    )
    matched_rows = np.concatenate(
        [np.flatnonzero(is_duplicate), row[~is_duplicate[row]]]
    )
    return pa.record_batch(
        {"digest": segments["digest"].take(matched_rows), "span": matched_spans}
    )


def _remove_windows(block: pa.RecordBatch, length: int) -> pa.RecordBatch:
    data, offsets = flatten_column(block["text"])
    # Pad each text by one position so that spans from adjacent texts are not merged.
    padded_offsets = offsets + np.arange(len(offsets))
    starts, ends = _unpack_spans(block, padded_offsets)
    starts, ends = merge_spans(starts, ends + length - 1)
    row = _row_at(padded_offsets, starts)
    span_offsets = np.searchsorted(row, np.arange(len(offsets)))
    spans = pa.StructArray.from_arrays(
        [starts - padded_offsets[row], ends - padded_offsets[row]], ["start", "end"]
    )
    run_lengths = np.diff(
        np.column_stack([starts - row, ends - row]).ravel(), prepend=0, append=len(data)
    )
    retained_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    columns = {
        "doc_id": block["doc_id"],
        "n_bytes": np.diff(offsets),
        "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
        "kept": to_binary_column(
            retained_bytes, offsets - lengths_to_offsets(ends - starts)[span_offsets]
        ),
    }
    return pa.record_batch(columns)


def _group_spans_by_text(df: DataFrame) -> DataFrame:
    """Collect distinct spans per digest. Duplicate texts emit the same spans, so text length bounds the set size."""
    return df.groupBy("digest").agg(F.collect_set("span").alias("spans"))


def _pack_spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return (starts << 32) | ends


def _unpack_spans(
    batch: pa.RecordBatch, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    spans = batch["spans"].flatten().to_numpy()
    base_offsets = np.repeat(
        offsets[:-1], batch["spans"].value_lengths().fill_null(0).to_numpy()
    )
    return base_offsets + (spans >> 32), base_offsets + (spans & 0xFFFFFFFF)


def _row_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(offsets, positions, "right") - 1
