"""Mix sources to target weights, where a document may belong to several sources.

Documents are aggregated by membership pattern (their set of sources), and a min-cost flow allocates each pattern's
words to its sources with minimal repetition. A pattern's documents are then sorted in a seeded order, repeated once
per epoch, and split into consecutive segments, one per source. Only sizes and sort keys are shuffled to find each
segment's upper bound. Each document is then assigned locally by comparing its sort key with those bounds.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakedock.functions.columns import row_struct
from lakedock.llm.arrays import flatten_column
from lakedock.llm.quotas import Source, capped_targets, min_cost_max_flow
from lakedock.llm.scratch import new_scratch_path, use_small_batches
from lakedock.llm.texts import doc_id, slice_by_bytes, text_bytes
from lakedock.session import checkpoint
from lakedock.skew import KeyedOrder
from lakedock.sources.storage import store

# The flow is solved on the driver and broadcast, with one row per pattern.
MAX_PATTERNS = 200_000

_SEGMENT_TYPE = pa.struct({"source": pa.string(), "end": pa.int64()})
_SEGMENTS_SCHEMA = pa.schema(
    {"pattern": pa.string(), "words": pa.int64(), "stretches": pa.list_(_SEGMENT_TYPE)}
)


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace. Null text counts as 0."""

    def count_batch(texts: pa.Array) -> np.ndarray:
        data, offsets = flatten_column(texts)
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        prev_in_word = np.concatenate([[False], in_word])
        prev_in_word[offsets] = False
        return np.diff(
            np.searchsorted(np.flatnonzero(in_word & ~prev_in_word[:-1]), offsets)
        )

    @F.arrow_udf("long")
    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([count_batch(texts[rows]) for rows in slice_by_bytes(texts)])
        )

    return count_words(text_bytes())


class CorpusMixer:
    """Materializes documents and their word counts once in shared storage, then samples any number of mixes.

    ``sources`` holds each document's sources as an array of strings. Null is a valid source, and a null array is
    treated as ``[null]``. ``carry`` lists the pass-through columns (default: all); no column names are reserved.

    Size is the ``word_count`` of the full text. Documents with no words or an empty source array are never sampled.
    Each row is a separate document, even if its id is null or duplicated. Empty input produces an empty mix.
    The result is deterministic for a given input and ``seed``, regardless of partitioning.
    """

    def __init__(
        self,
        docs: DataFrame,
        sources: Column,
        carry: Sequence[str] | None = None,
        max_epochs: int = 3,
        seed: int = 0,
    ):
        self.max_epochs = max_epochs
        doc_sources = F.coalesce(
            sources.cast("array<string>"), F.array(F.lit(None).cast("string"))
        )
        sized_docs = docs.select(
            (F.struct("*") if carry is None else row_struct(carry)).alias("document"),
            F.to_json(F.array_sort(F.array_distinct(doc_sources))).alias("pattern"),
            word_count().alias("size"),
            F.xxhash64(F.lit(seed), doc_id(), text_bytes()).alias("draw"),
            F.monotonically_increasing_id().alias("serial"),
        )
        use_small_batches(docs.sparkSession)
        self._rows = store(
            docs.sparkSession, sized_docs, new_scratch_path(docs.sparkSession)
        )
        totals = sorted(
            self._rows.groupBy("pattern")
            .agg(F.sum("size"))
            .limit(MAX_PATTERNS + 1)
            .collect()
        )
        if len(totals) > MAX_PATTERNS:
            raise ValueError(
                f"the documents have more than {MAX_PATTERNS} different sets of sources"
            )
        self._names = {
            tuple(json.loads(pattern_json)): pattern_json for pattern_json, _ in totals
        }
        self._capacities = {
            pattern: num_words for pattern, (_, num_words) in zip(self._names, totals)
        }

    @property
    def source_sizes(self) -> dict[Source, int]:
        """Total word count per source. A document counts toward every source it belongs to."""
        sizes: Counter[Source] = Counter()
        for pattern, num_words in self._capacities.items():
            sizes.update(dict.fromkeys(pattern, num_words))
        return dict(sizes)

    def targets(
        self, weights: Mapping[Source, float], fraction: float = 1.0
    ) -> dict[Source, float]:
        """Return the target word count per source for a mix of ``fraction`` times the corpus size."""
        return capped_targets(
            self.source_sizes,
            weights,
            fraction * sum(self._capacities.values()),
            self.max_epochs,
        )

    def plan(self, targets: Mapping[Source, float]) -> DataFrame:
        """Return one row per document: ``document`` (pass-through columns), ``size`` and ``uses`` (assigned sources).

        Each document is assigned whole to the segment containing its midpoint, so a source deviates from its allocation
        in a pattern by less than that pattern's largest document. If sources overlap too much to meet every target
        within ``max_epochs``, they share all available words. Pass-through columns are not shuffled.
        """

        def find_segment(epoch: Column) -> Column:
            candidates = F.filter(
                "stretches",
                lambda segment: segment["last"] >= _sampling_sort_key(epoch),
            )
            return F.when(F.col("size") > 0, F.get(candidates, 0))

        assigned_sources = F.array_compact(
            F.transform(F.lit(list(range(self.max_epochs))), find_segment)
        )["source"]
        docs_with_bounds = self._rows.join(
            F.broadcast(self._last_places(targets)), "pattern", "left"
        )
        return docs_with_bounds.select(
            "document", "size", assigned_sources.alias("uses")
        )

    def mix(self, targets: Mapping[Source, float]) -> DataFrame:
        """Return the pass-through columns of the sampled documents, with one row for each time a document is sampled."""
        return (
            self.plan(targets)
            .select("document", F.explode("uses"))
            .select("document.*")
        )

    def _last_places(self, targets: Mapping[Source, float]) -> DataFrame:
        """Return one row per sampled pattern, with its segments' upper bounds and sources sorted in ``stretches``."""
        quotas = {source: round(num_words) for source, num_words in targets.items()}
        flow = min_cost_max_flow(self._capacities, quotas, self.max_epochs)
        segments = [
            {
                "pattern": self._names[pattern],
                "words": self._capacities[pattern],
                "stretches": list(zip(allocation, accumulate(allocation.values()))),
            }
            for pattern, allocation in flow.items()
        ]
        segments = F.broadcast(
            self._rows.sparkSession.createDataFrame(
                pa.Table.from_pylist(segments, _SEGMENTS_SCHEMA)
            )
        )

        sizes = self._rows.drop("document").filter("size > 0")
        cumulative = KeyedOrder(sizes, ["pattern"], ["draw", "serial"]).running_totals(
            sizes, {"reach": F.col("size")}
        )
        doubled_midpoint = F.expr("2 * (epoch * words + reach) - size")
        assigned_segment = F.get(
            F.filter(
                "stretches", lambda segment: 2 * segment["end"] > doubled_midpoint
            ),
            0,
        )
        return checkpoint(
            cumulative.join(segments, "pattern")
            .withColumn("epoch", F.explode(F.lit(list(range(self.max_epochs)))))
            .filter(assigned_segment.isNotNull())
            .groupBy("pattern", assigned_segment["source"].alias("source"))
            .agg(F.max(_sampling_sort_key(F.col("epoch"))).alias("last"))
            .groupBy("pattern")
            .agg(
                F.sort_array(F.collect_list(F.struct("last", "source"))).alias(
                    "stretches"
                )
            )
        )


def _sampling_sort_key(epoch: Column) -> Column:
    return F.struct(epoch.alias("epoch"), "draw", "serial")
