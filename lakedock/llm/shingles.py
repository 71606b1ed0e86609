"""Compute TF-IDF weights for word shingles, with exact document frequencies and without shuffling any text.

Each block of texts emits its distinct shingles once, packed into one message per hash range (``parcels``). The
reducer for a range sums the counts and returns only shingles that occur in multiple documents. These responses are
grouped by source block id (``home``) with the block's local message, which holds the entries it did not send.
A shingle that occurs in every document therefore costs its reducer only one entry per block.

A very large corpus has more ranges than a block has shingles, so message headers would outweigh the payload.
Blocks then send to wider ranges, where each relay pre-aggregates the messages from a subset of blocks and queries
the narrower ranges. The frequencies are the same either way, and one relay stage is enough for a petabyte.

A text's remaining shingles are unique to it: they cannot match anything, so only their total weight matters.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lakedock.llm.arrays import (
    to_binary_column,
    flatten_column,
    lookup_sorted,
    mix64,
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
    find_run_starts,
)
from lakedock.llm.scratch import Checkpointer
from lakedock.llm.texts import (
    DIGEST_BYTES,
    iter_blocks,
    digest,
    hash_ngrams,
    sanitized_text,
    deduplicate_block,
    hash_words,
)
from lakedock.session import shuffle_partitions

# Bytes of text per hash range. A task aggregates the shingles of one range at a time.
RANGE_BYTES = 4 << 20
# Maximum number of messages a block or relay splits its shingles into, which leaves dozens in each.
MAX_FAN_OUT = 1 << 14
# Approximate number of ranges or blocks a task processes sequentially, regardless of corpus size.
GROUPS_PER_TASK = 32

# An entry packs 48 bits of the shingle hash with the text's index within its block in the low 16 bits.
_TEXT_BITS = 16
_TEXT_MASK = np.uint64((1 << _TEXT_BITS) - 1)
_MEMBER_DTYPE = np.dtype(
    [("digest", f"V{DIGEST_BYTES}"), ("copies", "<i8"), ("size", "<i8")]
)
_MESSAGE_SCHEMA = pa.schema(
    dict.fromkeys(["range", "home"], pa.int64())
    | dict.fromkeys(["entries", "tf", "df", "members"], pa.binary())
)
_SHINGLE_COUNTS_SCHEMA = (
    "digest binary, copies long, size long, features binary, tf binary, df binary"
)


@dataclass(frozen=True)
class TfIdf:
    """Weights shingles as tf * (1 + ln((1 + documents) / (1 + df))), where df counts rows, including duplicates.

    Each shingle's df is floored at the median df of its text. Near-duplicates raise the df of everything they
    share, so without the floor a few edited words would dominate. Shingles above the median still get lower weights.
    """

    documents: int
    least_shared: float

    def weigh(self, counts: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
        """Return each text's weighted set, and a mask of texts whose shared weight fraction reaches ``least_shared``.

        A set holds the text's digest, the ``features`` (uint64) shared with other texts, their ``weights`` (float32),
        the sum of those weights as ``shared``, and the ``total`` weight including unique shingles.
        """
        (tf, offsets), (df, _) = flatten_column(
            counts["tf"], np.uint32
        ), flatten_column(counts["df"], np.uint32)
        text_idx = list_parent_indices(np.diff(offsets))
        copies = counts["copies"].to_numpy()
        num_singletons = counts["size"].to_numpy() - np.bincount(
            text_idx, tf, len(counts)
        ).astype(np.int64)
        is_shared = df > copies[text_idx]
        median = _median_df(text_idx, tf, df, num_singletons)
        text_idx, tf, df = (
            text_idx[is_shared],
            tf[is_shared],
            np.maximum(df, median[text_idx])[is_shared],
        )
        weights = (tf * self._idf(df)).astype(np.float32)
        offsets = np.searchsorted(text_idx, np.arange(len(offsets)))
        shared = np.bincount(text_idx, weights, len(counts)).astype(float)
        # A unique shingle occurs only in exact duplicates of its text, so its df never exceeds the median.
        total = shared + (
            counts["size"].to_numpy() - np.bincount(text_idx, tf, len(counts))
        ) * self._idf(median)
        columns = {
            "digest": counts["digest"],
            "features": to_binary_column(
                flatten_column(counts["features"], np.uint64)[0][is_shared], offsets
            ),
            "weights": to_binary_column(weights, offsets),
            "shared": shared,
            "total": total,
        }
        return pa.record_batch(columns), (shared > 0) & (
            shared >= self.least_shared * total
        )

    def _idf(self, df: np.ndarray) -> np.ndarray:
        return 1 + np.log((1 + self.documents) / (1.0 + df))


def _median_df(
    text: np.ndarray, tf: np.ndarray, df: np.ndarray, num_singletons: np.ndarray
) -> np.ndarray:
    """Return each text's lower median df over all shingle occurrences, adding ``num_singletons`` with a df of 1."""
    order = np.argsort(text.astype(np.int64) << 32 | df)
    tf_sums = np.bincount(text, tf, len(num_singletons)).astype(np.int64)
    rank = (tf_sums + num_singletons - 1) // 2 - num_singletons
    indices = np.searchsorted(
        np.cumsum(tf[order], dtype=np.int64),
        (lengths_to_offsets(tf_sums)[:-1] + rank)[rank >= 0],
        "right",
    )
    median = np.ones(len(num_singletons), df.dtype)
    median[rank >= 0] = df[order[indices]]
    return median


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return ``width``-word shingle hashes and their count per text. Texts with 1 to ``width`` words produce one."""
    words, offsets = hash_words(texts)
    lengths = np.diff(offsets)
    padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    words = np.insert(words, np.repeat(offsets[1:], padding), 0)
    counts = np.maximum(lengths + padding - width + 1, 0)
    return (
        mix64(
            hash_ngrams(words, width)[
                concat_ranges(lengths_to_offsets(lengths + padding)[:-1], counts)
            ]
        ),
        counts,
    )


def compute_shingle_frequencies(
    docs: DataFrame, width: int, weighting: TfIdf, corpus_bytes: int, keep: Checkpointer
) -> DataFrame:
    """Return one row per distinct text that may meet the shared weight threshold, as input for ``TfIdf.weigh``.

    The columns are ``digest``, the number of ``copies``, the ``size`` in shingles, and the ``features`` (uint64),
    ``tf`` and ``df`` (uint32) of the shingles that occur in multiple documents.
    """
    fan_out, hops = plan_shuffle(corpus_bytes)
    num_partitions = max(
        shuffle_partitions(docs.sparkSession),
        corpus_bytes // (RANGE_BYTES * GROUPS_PER_TASK),
    )

    def emit_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, block in enumerate(
            iter_blocks(batches), TaskContext.get().partitionId() << 32
        ):
            yield from _build_messages(block, block_id, width, fan_out)

    def select_candidates(parcels: pa.Table) -> pa.Table:
        counts = _reassemble_texts(parcels)
        # Duplicates in other blocks still count as separate texts here, so this filter has no false negatives.
        return pa.table(counts.filter(weighting.weigh(counts)[1]))

    # Sorting within partitions makes duplicates adjacent and keeps blocks deterministic across task retries.
    texts = docs.select(sanitized_text(), digest()).sortWithinPartitions("digest")
    responses = _fetch_document_frequencies(
        texts.mapInArrow(emit_messages, from_arrow_schema(_MESSAGE_SCHEMA)),
        fan_out,
        hops,
        num_partitions,
        keep,
    )
    by_block = _group_across_partitions(
        responses, "home", F.xxhash64("home"), num_partitions
    )
    counts = keep(by_block.applyInArrow(select_candidates, _SHINGLE_COUNTS_SCHEMA))
    return counts.groupBy("digest").agg(
        F.sum("copies").alias("copies"),
        *(F.first(name).alias(name) for name in ("size", "features", "tf", "df")),
    )


def plan_shuffle(corpus_bytes: int) -> tuple[int, int]:
    """Return the fan-out (hash ranges per sender) and the number of relay stages for a corpus of this size."""
    num_ranges = max(1, math.ceil(corpus_bytes / RANGE_BYTES))
    hops = 0
    while MAX_FAN_OUT ** (hops + 1) < num_ranges:
        hops += 1
    return math.ceil(num_ranges ** (1 / (hops + 1))), hops


def _fetch_document_frequencies(
    parcels: DataFrame, fan_out: int, hops: int, num_partitions: int, keep: Checkpointer
) -> DataFrame:
    """Return the messages with corpus-wide document frequencies, aggregated through ``hops`` relay stages."""
    if not hops:
        return _group_across_partitions(
            parcels, "range", F.col("range"), num_partitions
        ).applyInArrow(_count_document_frequencies, parcels.schema)

    def pre_aggregate(messages: pa.Table) -> pa.Table:
        shingles, df, _ = _totals(messages)
        range_ids = messages["range"][0].as_py() * fan_out + (
            mix64(shingles + hops) % fan_out
        ).view(np.int64)
        order = np.argsort(range_ids)
        relay_id = messages["relay"][0].as_py()
        return pa.table(
            _build_range_messages(
                range_ids[order],
                relay_id,
                shingles[order],
                np.zeros_like(df),
                df[order],
            )
        )

    parcels = keep(parcels)
    relays_per_range = F.lit(fan_out**hops)
    relay_id = F.col("range") * relays_per_range + F.pmod(
        F.xxhash64("home"), relays_per_range
    )
    by_relay = (
        parcels.where("range >= 0")
        .withColumn("relay", relay_id)
        .repartition(num_partitions, "relay")
        .groupBy("relay")
    )
    answers = _fetch_document_frequencies(
        by_relay.applyInArrow(pre_aggregate, parcels.schema),
        fan_out,
        hops - 1,
        num_partitions,
        keep,
    )
    cogrouped = by_relay.cogroup(
        answers.repartition(num_partitions, "home").groupBy("home")
    )
    return cogrouped.applyInArrow(_propagate_frequencies, parcels.schema).union(
        parcels.where("range < 0")
    )


def _group_across_partitions(
    parcels: DataFrame, key: str, number: Column, num_partitions: int
) -> GroupedData:
    """Group by ``key``, partitioned by ``number % num_partitions``. Consecutive numbers cause less skew than hashes."""
    with_partition_id = parcels.withColumn(
        "task", F.pmod(number, F.lit(num_partitions)).cast("int")
    )
    return with_partition_id.repartitionById(num_partitions, "task").groupBy(
        "task", key
    )


def _build_messages(
    block: pa.RecordBatch, block_id: int, width: int, num_ranges: int
) -> Iterator[pa.RecordBatch]:
    block, copies = deduplicate_block(block)
    hashes, sizes = hash_shingles(block["text"], width)
    text_idx = list_parent_indices(sizes).astype(np.uint16)
    order = np.argsort(hashes & ~_TEXT_MASK | text_idx)
    hashes, text_idx = hashes[order], text_idx[order]
    starts = find_run_starts(hashes, text_idx)
    hashes = hashes[starts]
    text_idx = text_idx[starts]
    tf = np.diff(starts, append=len(order)).astype(np.uint32)
    entries = hashes << _TEXT_BITS | text_idx
    sent_idx = find_run_starts(hashes)

    range_ids = ((hashes[sent_idx] >> 32) * np.uint64(num_ranges) >> 32).view(np.int64)
    yield _build_range_messages(
        range_ids,
        block_id,
        entries[sent_idx],
        tf[sent_idx],
        np.add.reduceat(copies[text_idx], sent_idx).astype(np.uint32),
    )

    members = np.rec.fromarrays(
        [flatten_column(block["digest"], _MEMBER_DTYPE["digest"])[0], copies, sizes],
        _MEMBER_DTYPE,
    )
    local_payload = [
        np.delete(entries, sent_idx).tobytes(),
        np.delete(tf, sent_idx).tobytes(),
        b"",
        members.tobytes(),
    ]
    yield pa.record_batch(
        [[value] for value in (-1 - block_id, block_id, *local_payload)],
        _MESSAGE_SCHEMA,
    )


def _build_range_messages(
    range_ids: np.ndarray,
    sender_id: int,
    entries: np.ndarray,
    tf: np.ndarray,
    df: np.ndarray,
) -> pa.RecordBatch:
    """Build one message per hash range. ``range_ids`` holds each entry's range and must be sorted."""
    offsets = np.append(find_run_starts(range_ids), len(range_ids))
    headers = [range_ids[offsets[:-1]], np.full(len(offsets) - 1, sender_id)]
    payload = [to_binary_column(values, offsets) for values in (entries, tf, df)]
    return pa.record_batch(
        [*headers, *payload, pa.nulls(len(offsets) - 1, pa.binary())], _MESSAGE_SCHEMA
    )


def _count_document_frequencies(parcels: pa.Table) -> pa.Table:
    """Sum the document frequencies for one hash range and attach them to its messages."""
    if parcels["range"][0].as_py() < 0:
        return parcels.select(_MESSAGE_SCHEMA.names)
    _, df, inverse = _totals(parcels)
    return _filter_shared_shingles(parcels, df[inverse])


def _propagate_frequencies(parcels: pa.Table, answers: pa.Table) -> pa.Table:
    """Attach the document frequencies returned by the next stage (``answers``) to one relay's messages."""
    if not len(answers):
        return _MESSAGE_SCHEMA.empty_table()
    (shingles, totals, _), (entries, _) = _totals(answers), flatten_column(
        parcels["entries"], np.uint64
    )
    is_shared, indices = lookup_sorted(shingles, entries & ~_TEXT_MASK)
    df = np.ones(len(entries), np.uint32)
    df[is_shared] = totals[indices]
    return _filter_shared_shingles(parcels, df)


def _totals(parcels: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct shingles in the messages, their summed counts, and each entry's index into them."""
    shingles, inverse = np.unique(
        flatten_column(parcels["entries"], np.uint64)[0] & ~_TEXT_MASK,
        return_inverse=True,
    )
    totals = np.bincount(inverse, flatten_column(parcels["df"], np.uint32)[0])
    return (
        shingles,
        np.minimum(totals, np.iinfo(np.uint32).max).astype(np.uint32),
        inverse,
    )


def _filter_shared_shingles(parcels: pa.Table, df: np.ndarray) -> pa.Table:
    """Attach ``df`` to the message entries and drop those with a document frequency of 1."""
    (entries, offsets), shared_idx = flatten_column(
        parcels["entries"], np.uint64
    ), np.flatnonzero(df > 1)
    payload, offsets = (
        entries,
        flatten_column(parcels["tf"], np.uint32)[0],
        df,
    ), np.searchsorted(shared_idx, offsets)
    columns = [
        parcels["range"],
        parcels["home"],
        *(to_binary_column(values[shared_idx], offsets) for values in payload),
    ]
    return pa.table([*columns, parcels["members"]], _MESSAGE_SCHEMA).filter(
        np.diff(offsets) > 0
    )


def _reassemble_texts(parcels: pa.Table) -> pa.RecordBatch:
    """Return one row per text in a block, with the frequencies of its shingles that occur in multiple documents."""
    local = parcels.filter(pc.field("range") < 0)
    responses = parcels.filter(pc.field("range") >= 0)
    members = flatten_column(local["members"], _MEMBER_DTYPE)[0]
    local_entries = flatten_column(local["entries"], np.uint64)[0]
    entries = flatten_column(responses["entries"], np.uint64)[0]
    df = flatten_column(responses["df"], np.uint32)[0]
    order = np.argsort(entries)
    df = np.concatenate(
        [df, df[order[np.searchsorted(entries[order], local_entries & ~_TEXT_MASK)]]]
    )
    tf = np.concatenate(
        [flatten_column(part["tf"], np.uint32)[0] for part in (responses, local)]
    )
    entries = np.concatenate([entries, local_entries])

    order = np.argsort(entries << (64 - _TEXT_BITS) | entries >> _TEXT_BITS)
    offsets = lengths_to_offsets(
        np.bincount((entries & _TEXT_MASK).view(np.int64), minlength=len(members))
    )
    columns = {
        "digest": to_binary_column(members["digest"], np.arange(len(members) + 1)),
        "copies": members["copies"].copy(),
        "size": members["size"].copy(),
        "features": to_binary_column(entries[order] >> _TEXT_BITS, offsets),
        "tf": to_binary_column(tf[order], offsets),
        "df": to_binary_column(df[order], offsets),
    }
    return pa.record_batch(columns)
