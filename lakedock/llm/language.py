"""Language identification using prediction by partial matching (PPM; Cleary and Witten 1984; Moffat 1990).

Each language has a tree of the byte contexts seen in its training data. A byte is encoded in the longest known
preceding context; if it was never seen there, the model encodes an escape and backs off to the next shorter context.
Statistics are frozen after training, and each text is assigned the language whose tree encodes it in the fewest bits.
Texts are lowercased first, and each run of punctuation and whitespace is collapsed to a single space.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakedock.llm.arrays import sliding_uint64, lookup_sorted, find_run_starts
from lakedock.llm.scratch import use_small_batches
from lakedock.llm.texts import (
    SPACE,
    iter_blocks,
    doc_id,
    normalize_texts,
    slice_by_bytes,
    sanitized_text,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000
MAX_ORDER = 6

_TILE_BYTES = 1 << 20


class _ContextLevel(NamedTuple):
    """Statistics for one context length. Each n-gram is a context plus the next byte, packed as a big-endian integer."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


class ContextTree:
    """PPM model for one language, using escape method C with full exclusion.

    A context seen n times with d distinct next bytes has escape probability d / (n + d). Those d bytes are then
    excluded from the shorter context. This only rescales its distribution, so the factor is included in the escape cost.
    """

    def __init__(self, max_order_ngrams: np.ndarray, times: np.ndarray, order: int):
        self._levels: list[_ContextLevel] = []
        for length in range(order + 1):
            ngrams, inverse = np.unique(
                _last_bytes(max_order_ngrams, length + 1), return_inverse=True
            )
            counts = np.bincount(inverse, times)
            context_starts = find_run_starts(ngrams >> 8)
            distinct_counts = np.diff(context_starts, append=len(ngrams))
            totals = np.add.reduceat(counts, context_starts) + distinct_counts
            excluded_prob = np.add.reduceat(np.exp2(-self.bits(ngrams)), context_starts)
            ngram_bits = np.log2(np.repeat(totals, distinct_counts) / counts)
            escape_bits = np.log2(totals / distinct_counts * (1 - excluded_prob))
            self._levels.append(
                _ContextLevel(
                    ngrams, ngram_bits, ngrams[context_starts] >> 8, escape_bits
                )
            )

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the exact code length of each n-gram's last byte given its context."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length, level in reversed(list(enumerate(self._levels))):
            suffixes = _last_bytes(ngrams[pending], length + 1)
            found, indices = lookup_sorted(level.grams, suffixes)
            bits[pending[found]] += level.gram_bits[indices]
            pending = pending[~found]
            escapes, indices = lookup_sorted(level.contexts, suffixes[~found] >> 8)
            bits[pending[escapes]] += level.escape_bits[indices]
        bits[pending] += 8
        return bits


@dataclass(frozen=True)
class LanguageModel:
    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's code length in bits per language, and the number of bytes encoded."""
        bits = np.zeros((len(texts), len(self.trees)))
        sizes = np.zeros(len(texts))
        for ngrams, rows, row_starts in _grams(texts, self.order):
            encoded = pa.array(ngrams).dictionary_encode()
            unique_ngrams = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy().astype(np.intp)
            # Search in sorted order for CPU cache locality.
            sort_order = np.argsort(unique_ngrams)
            costs = np.empty(len(unique_ngrams))
            for lang_idx, tree in enumerate(self.trees.values()):
                costs[sort_order] = tree.bits(unique_ngrams[sort_order])
                bits[rows, lang_idx] += np.add.reduceat(costs[indices], row_starts)
            sizes[rows] += np.diff(row_starts, append=len(ngrams))
        return bits, sizes


def train(
    labeled_docs: DataFrame,
    order: int = 4,
    training_bytes: int = 16 << 20,
    max_grams: int = 2_000_000,
) -> LanguageModel:
    """Train on ``text`` and ``lang`` with contexts of up to ``order`` bytes, skipping rows with no label or no letters.

    The model is fitted on a hash-based sample of whole texts, about ``training_bytes`` in total. Sampled texts are
    deduplicated. Only the ``max_grams`` most frequent n-grams are retained, which bounds the size of the model sent to
    the executors. Both budgets are split evenly across languages, and at least one text is sampled per language.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 0 and {MAX_ORDER}")
    use_small_batches(labeled_docs.sparkSession)
    docs = labeled_docs.filter(F.col("lang").isNotNull() & _has_letter()).select(
        F.col("lang").cast("string"), "text"
    )
    docs = docs.withColumn("draw", F.xxhash64("text") / 2.0**64 + 0.5)
    totals = (
        docs.groupBy("lang")
        .agg(F.sum(F.octet_length("text")), F.min("draw"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not totals:
        return LanguageModel(order, {})
    rates = [
        {"lang": lang, "rate": max(training_bytes / len(totals) / size, min_rate)}
        for lang, size, min_rate in totals
    ]
    rates = F.broadcast(
        labeled_docs.sparkSession.createDataFrame(pa.Table.from_pylist(rates))
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            for lang in block["lang"].unique():
                for ngrams, _, _ in _grams(
                    block["text"].filter(pc.equal(block["lang"], lang)), order
                ):
                    unique_ngrams, counts = np.unique(ngrams, return_counts=True)
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(counts)),
                            "gram": unique_ngrams,
                            "times": counts,
                        }
                    )

    frequency_window = Window.partitionBy("lang").orderBy(F.desc("times"), "gram")
    ngram_counts = (
        docs.join(rates, "lang")
        .filter("draw <= rate")
        .select("lang", sanitized_text())
        .distinct()
        .mapInArrow(count_ngrams, "lang string, gram long, times long")
        .groupBy("lang", "gram")
        .agg(F.sum("times").alias("times"))
        .withColumn("place", F.row_number().over(frequency_window))
        .filter(F.col("place") <= max_grams // len(totals))
        .toArrow()
    )
    trees = {}
    for lang in sorted(ngram_counts["lang"].unique().to_pylist()):
        lang_counts = ngram_counts.filter(pc.equal(ngram_counts["lang"], lang))
        trees[lang] = ContextTree(
            lang_counts["gram"].to_numpy(), lang_counts["times"].to_numpy(), order
        )
    return LanguageModel(order, trees)


def predict_language(model: LanguageModel) -> Column:
    """Predict the language of ``text`` as a struct of lang_pred, score (posterior probability) and bits_per_byte."""

    @F.arrow_udf("lang_pred string, score double, bits_per_byte double")
    def predict(texts: pa.Array) -> pa.Array:
        batch_results = [
            model.code_lengths(texts[rows])
            for rows in slice_by_bytes(texts, _TILE_BYTES)
        ]
        bits, sizes = map(np.concatenate, zip(*batch_results))
        min_bits = bits.min(1)
        labels = pa.array(list(model.trees)).take(bits.argmin(1))
        fields = [
            labels,
            1 / np.exp2(min_bits[:, None] - bits).sum(1),
            min_bits / np.maximum(sizes, 1),
        ]
        return pa.StructArray.from_arrays(
            fields, ["lang_pred", "score", "bits_per_byte"]
        )

    null_bits = F.lit(None).cast("double").alias("bits_per_byte")
    unknown = F.struct(
        F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), null_bits
    )
    return (
        F.when(_has_letter(), predict(sanitized_text())).otherwise(unknown)
        if model.trees
        else unknown
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id, lang_pred, score (0 to 1) and bits_per_byte for each input row, based only on its full text.

    Texts that are null or have no letters are labeled "und" with score 0, as are all texts if the model is empty.
    Ties are broken by language name. Rows are scored independently, so null and duplicate ids pass through. Other
    columns are ignored, and empty input produces an empty result.
    """
    return docs.select(doc_id(), predict_language(model).alias("language")).select(
        "doc_id", "language.*"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
    max_bits_per_byte: float = 6.0,
) -> DataFrame:
    """Filter to rows in one of ``languages`` (default: any trained language) with a score of at least ``min_score``.

    The score is only relative to the trained languages, so ``max_bits_per_byte`` rejects out-of-distribution text:
    a language's model needs 2 to 3 bits per byte for its own language, and more than 8 for noise or another script.
    """
    pred = predict_language(model)
    allowed = set(model.trees if languages is None else languages) - {UNDETERMINED}
    is_confident = (pred["score"] >= min_score) & (
        pred["bits_per_byte"] <= max_bits_per_byte
    )
    return docs.filter(pred["lang_pred"].isin(sorted(allowed)) & is_confident)


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _last_bytes(ngrams: np.ndarray, num_bytes: int) -> np.ndarray:
    return ngrams & ((1 << 8 * num_bytes) - 1)


def _grams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield, per tile, the n-gram ending at each byte, the row indices covered, and each row's offset in the tile.

    N-grams at the start of a text are left-padded with zero bytes, which never occur in normalized text.
    """
    data, offsets = normalize_texts(texts)
    is_space = data == SPACE
    is_extra_space = is_space & np.concatenate([[True], is_space[:-1]])
    data = data[~is_extra_space]
    offsets = offsets - np.searchsorted(np.flatnonzero(is_extra_space), offsets)
    byte_windows = sliding_uint64(np.concatenate([np.zeros(7, np.uint8), data])).view(
        ">i8"
    )
    for start in range(0, len(data), _TILE_BYTES):
        end = min(start + _TILE_BYTES, len(data))
        ngrams = _last_bytes(byte_windows[start:end].astype(np.int64), order + 1)
        for context_len in range(order):
            indices = (
                offsets[
                    (offsets + context_len >= start) & (offsets + context_len < end)
                ]
                + context_len
                - start
            )
            ngrams[indices] = _last_bytes(ngrams[indices], context_len + 1)
        tile_offsets = np.clip(offsets, start, end) - start
        rows = np.flatnonzero(np.diff(tile_offsets))
        yield ngrams, rows, tile_offsets[rows]
