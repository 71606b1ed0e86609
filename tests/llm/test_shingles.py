import random
from collections import Counter

import numpy as np
import pytest

from lakedock.llm import shingles
from lakedock.llm.scratch import workspace
from lakedock.llm.texts import digest

SHINGLE_WIDTH = 5


def reference_shingle_counts(texts):
    """Map each text with shared shingles (df > 1) to its row count and the (tf, df) pairs of those shingles."""
    words_by_text = {text: text.split() for text in texts if text}
    term_freq = {
        text: Counter(zip(*(words[offset:] for offset in range(SHINGLE_WIDTH))))
        for text, words in words_by_text.items()
    }
    doc_freq = Counter(shingle for text in texts if text for shingle in term_freq[text])
    shared = {
        text: sorted(
            (tf, doc_freq[shingle])
            for shingle, tf in counts.items()
            if doc_freq[shingle] > 1
        )
        for text, counts in term_freq.items()
    }
    return {
        text: (texts.count(text), counts) for text, counts in shared.items() if counts
    }


@pytest.mark.parametrize(("max_fan_out", "hops"), [(27, 0), (6, 1), (3, 2)])
def test_frequencies_are_exact_for_any_number_of_shuffle_hops(
    spark, monkeypatch, max_fan_out, hops
):
    choose = random.Random(0).choices
    texts = [
        " ".join(choose("abcdefghijkl", k=40))
        + " in every third text here" * (n % 3 == 0)
        for n in range(60)
    ]
    texts += [texts[1], texts[1], "a b c d e " * 4, "a b c d e", "", None]
    docs = spark.createDataFrame([(text,) for text in texts], "text string")
    corpus_bytes = 27 * shingles.RANGE_BYTES
    monkeypatch.setattr(shingles, "MAX_FAN_OUT", max_fan_out)
    assert shingles.plan_shuffle(corpus_bytes) == (max_fan_out, hops)

    with workspace(spark) as materialize:
        frequencies_df = shingles.compute_shingle_frequencies(
            docs,
            SHINGLE_WIDTH,
            shingles.TfIdf(len(texts), 0),
            corpus_bytes,
            materialize,
        )
        rows = frequencies_df.join(
            docs.select("text", digest()).distinct(), "digest"
        ).collect()

    def decode_counts(row):
        return sorted(
            zip(
                *(
                    np.frombuffer(values, np.uint32).tolist()
                    for values in (row.tf, row.df)
                )
            )
        )

    assert {
        row.text: (row.copies, decode_counts(row)) for row in rows
    } == reference_shingle_counts(texts)


@pytest.mark.parametrize(
    ("corpus_bytes", "hops"),
    [(0, 0), (64 << 30, 0), (65 << 30, 1), (10**14, 1), (10**16, 2)],
)
def test_shuffle_plan_bounds_fan_out_and_range_size(corpus_bytes, hops):
    fan_out, planned_hops = shingles.plan_shuffle(corpus_bytes)
    assert planned_hops == hops
    assert 1 <= fan_out <= shingles.MAX_FAN_OUT
    assert corpus_bytes / fan_out ** (hops + 1) <= shingles.RANGE_BYTES
