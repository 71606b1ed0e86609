import random
from collections import Counter

import pytest

from lakedock.llm.line_chunks import split_line_chunks, remove_repeated_chunks
from tests.helpers import assert_same_rows, collect_dicts
from tests.llm.corpora import documents, edge_case_rows, random_text


def random_lines(seed, num_lines):
    return "\n".join(
        random_text(f"{seed}-{line_no}", 3) for line_no in range(num_lines)
    )


PASSAGE = random_lines("shared", 60)
ROWS = [
    (n, f"{random_lines(n, n + 1)}\n{PASSAGE}\n{random_lines(-n - 1, 2)}")
    for n in range(6)
]


@pytest.mark.parametrize("radius", [1, 3])
def test_chunking_is_lossless_and_shift_resistant(spark, radius):
    chunks_by_doc = {
        row["doc_id"]: row["chunks"]
        for row in collect_dicts(
            split_line_chunks(documents(spark, ROWS), radius=radius)
        )
    }
    assert {
        doc_id: "\n".join(chunks) for doc_id, chunks in chunks_by_doc.items()
    } == dict(ROWS)
    assert (
        min(chunk.count("\n") for chunks in chunks_by_doc.values() for chunk in chunks)
        >= radius
    )
    shared_chunks = set.intersection(*map(set, chunks_by_doc.values()))
    assert sum(chunk.count("\n") + 1 for chunk in shared_chunks) >= 60 - 10 * radius


@pytest.mark.parametrize("keep_first", [True, False])
def test_removes_only_exact_duplicate_chunks(spark, spread_out, keep_first):
    rng = random.Random(0)
    rows = (
        ROWS
        + edge_case_rows()
        + [
            (None, PASSAGE),
            *[(7, random_lines("twice", 9))] * 2,
            (8, random_lines("long", 40_000)),
        ]
    )
    rows += [
        (
            20 + n,
            "\n".join(rng.choices(["a", "A", "", " ", "é\r"], k=rng.randint(1, 12))),
        )
        for n in range(80)
    ]
    docs = documents(spark, rows)

    chunked_rows = sorted(
        collect_dicts(split_line_chunks(docs)),
        key=lambda row: (row["doc_id"] is None, row["doc_id"], row["digest"]),
    )
    chunk_counts = Counter(
        chunk for row in chunked_rows for chunk in row["chunks"] or []
    )
    first_seen = {}
    expected = []
    for row in chunked_rows:
        chunks, removed = row["chunks"] or [], []
        for index, chunk in enumerate(chunks):
            location = row["doc_id"], row["digest"], index
            should_keep = (
                first_seen.setdefault(chunk, location) == location
                if keep_first
                else chunk_counts[chunk] == 1
            )
            removed += [index] * bool(
                "\n" in chunk and chunk.strip() and not should_keep
            )
        text = row["chunks"] and "\n".join(
            chunk for index, chunk in enumerate(chunks) if index not in removed
        )
        expected.append(
            {
                "doc_id": row["doc_id"],
                "text": text,
                "n_chunks": len(chunks),
                "removed": removed,
            }
        )
    assert_same_rows(remove_repeated_chunks(docs, keep_first), expected)
    assert (expected[0]["text"] == ROWS[0][1]) == keep_first and len(
        expected[1]["text"]
    ) < len(PASSAGE) / 3


def test_removal_rate_increases_with_duplicate_block_length(spark):
    expected_rates = {2: 0.03, 5: 0.23, 10: 0.6, 50: 0.9}
    num_pairs = 400
    rows = []
    for length in expected_rates:
        for doc_index in range(2 * num_pairs):
            unique_lines = [
                f"own {length} {doc_index} {line_no}" for line_no in range(12)
            ]
            shared_lines = [
                f"shared {length} {doc_index // 2} {line_no}"
                for line_no in range(length)
            ]
            rows.append(
                (
                    len(rows),
                    "\n".join(unique_lines[:6] + shared_lines + unique_lines[6:]),
                )
            )
    texts = [
        row["text"]
        for row in collect_dicts(remove_repeated_chunks(documents(spark, rows)))
    ]
    remaining_counts = Counter(
        line.rsplit(" ", 2)[0] for text in texts for line in text.split("\n")
    )
    for length, expected_rate in expected_rates.items():
        assert remaining_counts[f"own {length}"] == 2 * num_pairs * 12
        assert 2 - remaining_counts[f"shared {length}"] / (
            num_pairs * length
        ) == pytest.approx(expected_rate, abs=0.05)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_chunks(documents(spark, [])).count() == 0
