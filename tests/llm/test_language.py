import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from lakedock.llm import language, queries
from lakedock.llm.language import identify_languages, filter_by_language, train
from tests.helpers import assert_same_rows, collect_dicts, write_part
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    documents,
    edge_case_rows,
    random_text,
)

NGRAM_ORDER = 3
LABELLED_ROWS = [
    (3 * n + k, random_text(n, 40, lang).title() + "!", lang)
    for n in range(20)
    for k, lang in enumerate(SYLLABLES)
]


@pytest.fixture(scope="module")
def model(spark):
    return train(documents(spark, LABELLED_ROWS), NGRAM_ORDER)


def context_byte_pairs(text):
    data = (
        bytes(NGRAM_ORDER)
        + "".join(f"{word} " for word in re.findall(r"\w+", text.lower())).encode()
    )
    return [
        ([data[i - length : i] for length in range(NGRAM_ORDER, -1, -1)], data[i])
        for i in range(NGRAM_ORDER, len(data))
    ]


def reference_code_length(training_texts, text):
    context_counts = defaultdict(Counter)
    for contexts, byte in (
        pair
        for training_text in training_texts
        for pair in context_byte_pairs(training_text)
    ):
        for context in contexts:
            context_counts[context][byte] += 1
    bits = 0.0
    for contexts, byte in context_byte_pairs(text):
        excluded = set()
        for byte_counts in filter(None, map(context_counts.get, contexts)):
            total = sum(
                count for symbol, count in byte_counts.items() if symbol not in excluded
            ) + len(byte_counts)
            bits -= math.log2(byte_counts.get(byte, len(byte_counts)) / total)
            if byte in byte_counts:
                break
            excluded |= set(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("tile", [7, 1 << 20])
def test_code_lengths_match_reference(model, monkeypatch, tile):
    monkeypatch.setattr(language, "_TILE_BYTES", tile)
    texts = [
        random_text("new", 20, "fr"),
        "",
        "a",
        "...",
        "Zq9 語, THER-on",
        random_text("new", 20, "de"),
    ]
    training_sets = [
        [text for _, text, label in LABELLED_ROWS if label == lang]
        for lang in model.trees
    ]
    expected = [
        [
            reference_code_length(training_texts, text)
            for training_texts in training_sets
        ]
        for text in texts
    ]
    assert model.code_lengths(pa.array(texts))[0] == pytest.approx(np.array(expected))


@pytest.mark.parametrize("context", [b"the", b"zzz", b"\0\0\0", b"q e"])
def test_next_byte_probabilities_sum_to_one(model, context):
    assert np.exp2(
        -model.trees["en"].bits((int.from_bytes(context) << 8) + np.arange(256))
    ).sum() == pytest.approx(1)


def test_classifies_held_out_documents_without_label_leakage(spark, tmp_path):
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2
        for doc_id, _, _ in LABELLED_ROWS
    }
    mislabelled_rows = [
        (doc_id, text, "wrong" if is_held_out[doc_id] else lang)
        for doc_id, text, lang in LABELLED_ROWS
    ]
    write_part(tmp_path, "documents", DOCUMENTS_SCHEMA, mislabelled_rows)
    expected = [
        {"doc_id": doc_id, "held_out": is_held_out[doc_id], "lang_pred": lang}
        for doc_id, _, lang in LABELLED_ROWS
    ]
    predictions = queries.languages(spark, str(tmp_path)).filter(
        "score BETWEEN 0.99 AND 1"
    )
    assert_same_rows(predictions.select(*expected[0]), expected)


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, model
):
    rows = edge_case_rows() + [
        (1, "12 34"),
        (2, random_text(0, 5_000, "fr") + random_text(0, 200_000)),
    ]
    letter_flags = [any(map(str.isalpha, text or "")) for _, text, *_ in rows]
    expected = [
        {
            "doc_id": row[0],
            "lang_pred": "en" if has_letter else "und",
            "score": float(has_letter),
        }
        for row, has_letter in zip(rows, letter_flags)
    ]
    assert_same_rows(
        identify_languages(documents(spark, rows), model).drop("bits_per_byte"),
        expected,
    )


def test_filter_by_language_keeps_matching_rows_unchanged(spark, model):
    docs = documents(
        spark,
        LABELLED_ROWS
        + [(99, None), (None, "?"), (98, "это другой язык"), (97, "q8Zk3Jv0pW7bF")],
    )
    assert_same_rows(filter_by_language(docs, model), docs.filter("lang IS NOT NULL"))
    assert_same_rows(
        filter_by_language(docs, model, ["de"]), docs.filter("lang = 'de'")
    )


def test_small_sample_covers_every_language_and_ties_break_by_name(spark):
    docs = documents(
        spark,
        [
            (1, "same text", "b"),
            (2, "same text", "a"),
            (3, None, "c"),
            (4, "no label", None),
        ],
    )
    predictions = collect_dicts(
        identify_languages(
            docs.filter("doc_id = 1"), train(docs, training_bytes=1, max_grams=8)
        )
    )
    assert [(row["lang_pred"], row["score"]) for row in predictions] == [("a", 0.5)]


def test_duplicate_training_texts_do_not_bias_model(spark, model):
    model_with_duplicates = train(
        documents(spark, LABELLED_ROWS + LABELLED_ROWS[:1] * 500), NGRAM_ORDER
    )
    texts = pa.array([random_text("new", 20)])
    assert np.array_equal(
        model_with_duplicates.code_lengths(texts)[0], model.code_lengths(texts)[0]
    )


def test_training_and_inference_handle_empty_input(spark, model):
    empty_df = documents(spark, [])
    assert identify_languages(empty_df, model).count() == 0
    assert identify_languages(
        documents(spark, [(1, "text")]), train(empty_df)
    ).collect() == [(1, "und", 0.0, None)]
