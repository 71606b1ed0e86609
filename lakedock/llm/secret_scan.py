"""Detect credentials in text by pattern matching and password strength estimation.

Three kinds of secret are detected by format alone: ``assign``, ``access`` and ``hex``. In addition, any value
that appears in a credential context is scored by the ``guessing`` module. Low-scoring values are treated as
placeholders or plain prose and ignored. The rest are reported as ``weak`` or ``strong`` secrets.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lakedock.llm.arrays import to_binary_column
from lakedock.llm.guessing import PasswordStrengthEstimator
from lakedock.llm.scratch import workspace
from lakedock.llm.texts import iter_blocks, doc_id, normalize_texts, sanitized_text

# Regex and minimum value length per format. The full match is the finding's span; the last group is the value.
SECRET_FORMATS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]{12,})", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
FINDING_KINDS = (*SECRET_FORMATS, "weak", "strong")

# Credential contexts: config settings, prose, command lines, HTTP headers and URLs.
_SECRET_NAME_PATTERN = (
    r"(?i:pass(?:word|wd|phrase|code)|pwd|secret|token|(?:api|access|secret)[_-]?key)"
)
_SECRET_VALUE_PATTERN = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']*[^\s"'.,;)]))"""
CONTEXT_PATTERNS = (
    rf"""{_SECRET_NAME_PATTERN}["']?[ \t]*(?:=>|[:=])[ \t]*{_SECRET_VALUE_PATTERN}""",
    rf"(?i:pass(?:word|phrase|code) is:?|identified by|--password|authorization: bearer) +{_SECRET_VALUE_PATTERN}",
    r"://[^\s:/@]+:([^\s/@]+)@",
)

_FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "guess_bits": pa.float64(),
        "reading": pa.string(),
        "value_start": pa.int64(),
    }
)
_SCAN_SCHEMA = pa.schema({"doc_id": pa.int64(), "findings": pa.list_(_FINDING_TYPE)})


def get_frequent_words(
    docs: DataFrame, size: int = 30_000, max_length: int = 24
) -> list[str]:
    """Return the ``size`` most frequent words of 3 to ``max_length`` letters, for use as an attack dictionary."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            texts = to_binary_column(*normalize_texts(block["text"])).view(pa.string())
            words, counts = (
                pc.ascii_split_whitespace(texts).flatten().value_counts().flatten()
            )
            lengths = pc.utf8_length(words).to_numpy()
            is_word = pc.and_(
                pc.utf8_is_alpha(words), (lengths >= 3) & (lengths <= max_length)
            )
            yield pa.record_batch({"word": words, "times": counts}).filter(is_word)

    partial_counts = docs.select(sanitized_text()).mapInArrow(
        count_words, "word string, times long"
    )
    with workspace(docs.sparkSession) as checkpoint:
        word_counts = checkpoint(
            partial_counts.groupBy("word").agg(F.sum("times").alias("times"))
        )
        # Every task would return its own top N, so first filter out words too rare to reach the global top N.
        magnitude = F.length(F.bin("times"))
        histogram = sorted(
            word_counts.groupBy(magnitude).count().collect(), reverse=True
        )
        cumulative = zip(histogram, accumulate(num_words for _, num_words in histogram))
        min_magnitude = next(
            (bucket for (bucket, _), num_words in cumulative if num_words >= size), 0
        )
        ranked = word_counts.where(magnitude >= min_magnitude).orderBy(
            F.desc("times"), "word"
        )
        return [row.word for row in ranked.limit(size).collect()]


def scan_secrets(
    docs: DataFrame,
    words: Sequence[str] = (),
    min_bits: float = 16,
    strong_bits: float = 50,
) -> DataFrame:
    """Return ``doc_id`` and ``findings`` for each input row, with findings sorted by start, then FINDING_KINDS order.

    A finding holds its kind, its start and exclusive end offsets in code points, the value's guess cost in bits,
    and the lowest-cost pattern sequence (``reading``), such as "word+date". The value itself is not returned.
    It spans ``value_start`` to ``end``: an ``assign`` finding starts at the setting name, all others at the value.
    A value in a credential context is weak at ``min_bits`` or more, and strong at ``strong_bits`` or more.

    Texts are never truncated. Null or empty texts have no findings. Rows are scanned independently, so null
    and duplicate ids pass through. Other columns are ignored, and empty input produces no rows.
    """
    words = list(words)
    formats = {
        kind: (re.compile(pattern, re.ASCII), min_len)
        for kind, (pattern, min_len) in SECRET_FORMATS.items()
    }
    contexts = [re.compile(pattern, re.ASCII) for pattern in CONTEXT_PATTERNS]
    combined_pattern = "|".join(
        [*(pattern for pattern, _ in SECRET_FORMATS.values()), *CONTEXT_PATTERNS]
    )

    def find_secrets(text: str, estimator: PasswordStrengthEstimator) -> list[tuple]:
        def score_span(start: int, end: int) -> tuple[float, str]:
            bits, segments = estimator.cheapest(text[start:end])
            return bits, "+".join(segment.pattern for segment in segments)

        scores = {
            span: score_span(*span)
            for pattern in contexts
            for span in _find_value_spans(pattern, text)
        }
        findings = [
            (
                "strong" if bits >= strong_bits else "weak",
                *span,
                bits,
                pattern_sequence,
                span[0],
            )
            for span, (bits, pattern_sequence) in scores.items()
            if bits >= min_bits
        ]
        for kind, (pattern, min_len) in formats.items():
            for match in pattern.finditer(text):
                start, end = match.span(match.lastindex)
                if end - start >= min_len:
                    findings.append(
                        (
                            kind,
                            *match.span(),
                            *(scores.get((start, end)) or score_span(start, end)),
                            start,
                        )
                    )
        return sorted(
            findings,
            key=lambda finding: (
                finding[1],
                FINDING_KINDS.index(finding[0]),
                finding[2],
            ),
        )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        estimator = PasswordStrengthEstimator(words)
        for batch in batches:
            findings = [[]] * len(batch)
            # Prefilter with one vectorized regex pass to skip the many texts that match no pattern.
            for row in np.flatnonzero(
                pc.match_substring_regex(batch["text"], combined_pattern)
            ):
                findings[row] = find_secrets(batch["text"][row].as_py(), estimator)
            yield pa.record_batch([batch["doc_id"], findings], schema=_SCAN_SCHEMA)

    return docs.select(doc_id(), sanitized_text()).mapInArrow(
        scan_partition, from_arrow_schema(_SCAN_SCHEMA)
    )


def _find_value_spans(pattern: re.Pattern, text: str) -> Iterator[tuple[int, int]]:
    return (match.span(match.lastindex) for match in pattern.finditer(text))
