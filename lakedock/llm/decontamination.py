"""Benchmark decontamination: detect exact and approximate matches of benchmark items in documents.

Item-sized windows of each document are hashed with ``edit_lsh``, and those that share a key with an item are verified
by exact edit distance. Matching ignores case and punctuation. Items longer than 64 words are split evenly into
passages that are matched independently; if an item is within the edit rate, at least one of its passages is too.

Embedding every window is expensive, so windows are prefiltered using the q-gram lemma: k edits destroy at most k * q
of an item's word q-grams. The prefilter has no false negatives, but does not identify which item a window may match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakedock.llm.arrays import (
    lookup_sorted,
    merge_spans,
    list_parent_indices,
    concat_ranges,
    find_run_starts,
)
from lakedock.llm.edit_lsh import (
    MAX_WORDS,
    substring_edit_distances,
    lsh_keys,
    pad_sequences,
    repetitions_for,
)
from lakedock.llm.scratch import workspace
from lakedock.llm.texts import (
    iter_blocks,
    digest,
    doc_id,
    hash_ngrams,
    is_same_document,
    sanitized_text,
    hash_words,
)
from lakedock.session import checkpoint
from lakedock.skew import broadcast_if_small

# Approximate limit on index keys (12 bytes each) sent to tasks per pass. Larger benchmarks need multiple passes.
MAX_INDEX_KEYS = 4_000_000

_MAX_NGRAM_SIZE = 3
_PREFILTER_BITS = 20
_TILE_WINDOWS = 1 << 11
_TILE_PAIRS = 1 << 13


class _NgramPrefilter:
    """Selects candidate windows that share enough n-grams of ``width`` words with passages of the same length."""

    def __init__(
        self,
        passages: np.ndarray,
        lengths: np.ndarray,
        max_edits: np.ndarray,
        width: int,
    ):
        self._width = width
        self._needed = dict(
            zip(lengths.tolist(), (lengths + 1 - width * (max_edits + 1)).tolist())
        )
        counts = lengths - width + 1
        ngrams = hash_ngrams(passages.ravel(), width)[
            concat_ranges(np.arange(len(passages)) * MAX_WORDS, counts)
        ]
        order = np.argsort(ngrams)
        run_starts = find_run_starts(ngrams[order])
        length_masks = np.repeat(1 << (lengths - 1).astype(np.uint64), counts)
        self._grams = ngrams[order][run_starts]
        self._length_bits = np.bitwise_or.reduceat(length_masks[order], run_starts)
        self._sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self._sieve[ngrams >> (64 - _PREFILTER_BITS)] = True

    def windows(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start positions and lengths of candidate windows."""
        ngrams = hash_ngrams(words, self._width)
        candidates = np.flatnonzero(
            self._sieve[(ngrams >> (64 - _PREFILTER_BITS)).view(np.int64)]
        )
        found, indices = lookup_sorted(self._grams, ngrams[candidates])
        all_hits = candidates[found]
        length_masks = self._length_bits[indices]
        for length, min_hits in self._needed.items():
            hits = all_hits[length_masks & np.uint64(1 << (length - 1)) > 0]
            last_hits = hits[min_hits - 1 :]
            text_start = offsets[np.searchsorted(offsets, last_hits, "right") - 1]
            earliest = np.maximum(last_hits + self._width - length, text_start)
            latest = hits[: len(last_hits)]
            span_starts, span_ends = merge_spans(
                earliest[earliest <= latest], latest[earliest <= latest] + 1
            )
            starts = concat_ranges(span_starts, span_ends - span_starts)
            yield starts, np.full(len(starts), length)


class BenchmarkIndex:
    """LSH index of deduplicated benchmark passages. A shared passage is attributed to the first item containing it."""

    def __init__(
        self, item_ids: pa.Array, texts: pa.Array, edit_rate: float, repetitions: int
    ):
        words, offsets = hash_words(texts)
        sizes = np.diff(offsets)
        num_parts = -(-sizes // MAX_WORDS)
        item = list_parent_indices(num_parts)
        part = concat_ranges(0, num_parts)
        starts, ends = (
            offsets[item] + sizes[item] * (part + shift) // num_parts[item]
            for shift in (0, 1)
        )
        self._passages, first_idx = np.unique(
            pad_sequences(words, starts, ends, MAX_WORDS), axis=0, return_index=True
        )
        self._item_ids = item_ids.take(item[first_idx])
        self._lengths = (ends - starts)[first_idx]
        self._edits = (edit_rate * self._lengths + 1e-9).astype(np.int64)

        widths = np.minimum(self._lengths // (self._edits + 1), _MAX_NGRAM_SIZE)
        self._screens = [
            _NgramPrefilter(
                *(
                    values[widths == width]
                    for values in (self._passages, self._lengths, self._edits)
                ),
                width,
            )
            for width in np.unique(widths).tolist()
        ]
        self._repetitions = range(repetitions)
        keys = lsh_keys(self._passages, self._lengths, self._repetitions).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._key_passages = (order // repetitions).astype(np.int32)

    def matches(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray]]:
        """Yield batches of verified matches as (rows, item ids, edit distances). A passage may match more than once."""
        if not self._screens:
            return
        words, offsets = hash_words(texts)
        candidates = [
            windows
            for prefilter in self._screens
            for windows in prefilter.windows(words, offsets)
        ]
        all_starts, all_lengths = map(np.concatenate, zip(*candidates))
        for i in range(0, len(all_starts), _TILE_WINDOWS):
            starts = all_starts[i : i + _TILE_WINDOWS]
            lengths = all_lengths[i : i + _TILE_WINDOWS]
            rows = np.searchsorted(offsets, starts, "right") - 1
            windows = pad_sequences(
                words,
                starts,
                np.minimum(starts + lengths, offsets[rows + 1]),
                MAX_WORDS,
            )
            for window, passage in self._collisions(
                lsh_keys(windows, lengths, self._repetitions)
            ):
                row = rows[window]
                start = starts[window]
                length = lengths[window]
                max_edits = self._edits[passage]
                region_starts = np.maximum(start - max_edits, offsets[row])
                region_ends = np.minimum(
                    start + length + 2 * max_edits, offsets[row + 1]
                )
                regions = pad_sequences(
                    words,
                    region_starts,
                    region_ends,
                    (region_ends - region_starts).max(),
                )
                edits = substring_edit_distances(
                    self._passages[passage], length, regions
                )
                yield row[edits <= max_edits], self._item_ids.take(
                    passage[edits <= max_edits]
                ), edits[edits <= max_edits]

    def _collisions(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of distinct (window, passage) index pairs that share an LSH key."""
        pairs, num_passages = [], len(self._passages)
        for repetition_keys in keys.T:
            starts = np.searchsorted(self._keys, repetition_keys)
            counts = np.searchsorted(self._keys, repetition_keys, "right") - starts
            pairs.append(
                list_parent_indices(counts) * num_passages
                + self._key_passages[concat_ranges(starts, counts)]
            )
            if len(pairs[-1]) > _TILE_PAIRS:
                pairs = [np.unique(np.concatenate(pairs))]
        pairs = np.unique(np.concatenate(pairs))
        for i in range(0, len(pairs), _TILE_PAIRS):
            yield np.divmod(pairs[i : i + _TILE_PAIRS], num_passages)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_rate: float = 0.2,
    recall: float = 0.99,
    index_keys: int = MAX_INDEX_KEYS,
) -> DataFrame:
    """Return one row per matching document and benchmark item: doc_id, digest, item_id and the minimum ``edits``.

    ``benchmark`` needs an integer ``item_id`` and a ``text`` column. An item matches if inserting, deleting or
    substituting up to ``edit_rate`` of its words yields a span of the document. Exact matches are always found, matches
    at the edit limit with a probability of about ``recall``, and those beyond it never. A passage shared by several
    items is reported under the smallest of their ids in each pass.

    Documents and items whose text is null or has no words never match. Null ids are preserved, and duplicate rows count
    once. Other columns are ignored, and the result is empty if either input is. Documents are not shuffled.
    """
    if not 0 <= edit_rate < 1:
        raise ValueError("edit_rate must be at least 0 and below 1")
    repetitions = repetitions_for(recall, edit_rate)
    items = benchmark.select(F.col("item_id").cast("long"), sanitized_text())
    (max_passages,) = items.agg(
        F.sum(1 + F.octet_length("text") / (2 * MAX_WORDS))
    ).first()
    num_passes = math.ceil((max_passages or 1) * repetitions / index_keys)

    def find_leaks_in_pass(pass_idx: int) -> DataFrame:
        shard = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_passes)) == pass_idx
        ).distinct()
        item_ids, texts = (
            column.combine_chunks()
            for column in shard.toArrow().sort_by("item_id").columns
        )
        index = BenchmarkIndex(item_ids, texts, edit_rate, repetitions)

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in iter_blocks(batches, 1 << 20):
                for rows, matched_ids, edits in index.matches(block["text"]):
                    matched_docs = block.select(["doc_id", "digest"]).take(rows)
                    yield matched_docs.append_column(
                        "item_id", matched_ids
                    ).append_column("edits", pa.array(edits))

        texts = docs.select(doc_id(), digest(), sanitized_text())
        return texts.mapInArrow(
            scan_partition, "doc_id long, digest binary, item_id long, edits long"
        )

    with workspace(docs.sparkSession) as materialize:
        leaks = reduce(
            DataFrame.union,
            (
                materialize(find_leaks_in_pass(pass_idx))
                for pass_idx in range(num_passes)
            ),
        )
        return checkpoint(
            leaks.groupBy("doc_id", "digest", "item_id").agg(
                F.min("edits").alias("edits")
            )
        )


def flag_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return doc_id, a ``contaminated`` flag, and the closest match's item_id and edits for each input row."""
    best_matches = leaks.groupBy("doc_id", "digest").agg(
        F.min(F.struct("edits", "item_id")).alias("leak")
    )
    doc_keys = docs.select(doc_id(), digest())
    best_matches = broadcast_if_small(best_matches)
    return doc_keys.join(
        best_matches, is_same_document(doc_keys, best_matches), "left"
    ).select(
        doc_keys["doc_id"],
        F.col("leak").isNotNull().alias("contaminated"),
        "leak.item_id",
        "leak.edits",
    )


def drop_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop contaminated rows, preserving all columns. A clean row is kept even if a contaminated row shares its id."""
    keyed_docs = docs.select(F.struct("*").alias("document"), doc_id(), digest())
    leak_keys = broadcast_if_small(leaks.select("doc_id", "digest"))
    return keyed_docs.join(
        leak_keys, is_same_document(keyed_docs, leak_keys), "left_anti"
    ).select("document.*")
