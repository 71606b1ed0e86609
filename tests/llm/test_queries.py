"""Test the queries on the sample corpus against reference implementations or required properties."""

import hashlib
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from lakedock.llm import queries
from tests.brute_force import read
from tests.helpers import assert_same_rows, collect_dicts
from tests.llm import plain


@pytest.fixture(scope="module")
def texts(small_data_dir):
    return {
        row["doc_id"]: row["text"] or "" for row in read(small_data_dir, "documents")
    }


def test_near_duplicates(spark, small_data_dir, texts):
    expected, _ = plain.duplicate_classes(list(texts.items()))
    assert_same_rows(
        queries.near_duplicates(spark, small_data_dir).select("doc_id", "class_id"),
        expected,
    )


def test_nearest_vectors(spark, data_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/embeddings.parquet").create_view("embeddings")
        expected = conn.sql(queries.NEAREST_VECTORS_SQL).fetchall()
    assert sorted(queries.nearest_vectors(spark, data_dir).collect()) == sorted(
        expected
    )


def test_packed_tokens(spark, small_data_dir, texts, tokenizer_dir):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{queries.TOKENIZER_FILE}")
    expected = []
    start = 0
    for doc_id, text in sorted(texts.items()):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        expected.append(
            {
                "doc_id": doc_id,
                "start": start,
                "n_tokens": len(ids),
                "ids_crc32": zlib.crc32(ids),
            }
        )
        start += len(ids)
    assert_same_rows(queries.packed_tokens(spark, small_data_dir), expected)


def test_benchmark_leaks(spark, data_dir):
    def normalize(text):
        return " ".join(re.findall(r"\w+", (text or "").lower()))

    items = [
        normalize(row["text"]) for row in read(data_dir, "benchmark") if row["text"]
    ]
    texts = {
        row["doc_id"]: normalize(row["text"]) for row in read(data_dir, "documents")
    }
    expected = [
        {"doc_id": doc_id, "contaminated": any(item in text for item in items)}
        for doc_id, text in texts.items()
    ]
    assert_same_rows(
        queries.benchmark_leaks(spark, data_dir).select("doc_id", "contaminated"),
        expected,
    )


def test_document_shards(spark, small_data_dir, texts):
    sharded_df = queries.document_shards(spark, small_data_dir)
    assert_same_rows(
        sharded_df.drop("shard"),
        [
            {"doc_id": doc_id, "n_bytes": len(text.encode())}
            for doc_id, text in texts.items()
        ],
    )


def test_language_id_accuracy_on_held_out_documents(spark, data_dir):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read(data_dir, "documents")
        if row["lang"] and row["text"]
    }
    predictions = [
        row
        for row in collect_dicts(queries.languages(spark, data_dir))
        if row["held_out"] and row["doc_id"] in labels
    ]
    assert (
        sum(row["lang_pred"] == labels[row["doc_id"]] for row in predictions)
        >= 0.98 * len(predictions)
        >= 200
    )


def test_line_deduplication_empties_later_duplicate_documents(
    spark, small_data_dir, texts
):
    first_id_by_text = {
        text: doc_id for doc_id, text in sorted(texts.items(), reverse=True)
    }
    for row in collect_dicts(queries.deduplicated_lines(spark, small_data_dir)):
        text, deduplicated = texts[row["doc_id"]], row["text"] or ""
        assert Counter(deduplicated.splitlines()) <= Counter(text.splitlines())
        assert (
            first_id_by_text[text] == row["doc_id"]
            or "\n" not in text
            or not deduplicated.strip()
        )


def test_repeated_passages(spark, small_data_dir, texts):
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": row["n_bytes"],
            "n_removed": sum(span["end"] - span["start"] for span in row["spans"]),
            "n_spans": len(row["spans"]),
            "kept_sha256": hashlib.sha256(row["kept"]).hexdigest(),
        }
        for row in plain.remove_repeated_spans(list(texts.items()), 200)
    ]
    assert_same_rows(queries.repeated_passages(spark, small_data_dir), expected)
