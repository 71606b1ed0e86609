"""Tests for secret scanning. All passwords, keys and tokens in this file are fake."""

import hashlib
import random
import re
from functools import cache

import pytest

from lakedock.llm import queries
from lakedock.llm.guessing import (
    SEGMENT_PENALTY_BITS,
    PasswordStrengthEstimator,
    brute_force_bits,
)
from lakedock.llm.secret_scan import get_frequent_words, scan_secrets
from tests.helpers import assert_same_rows, collect_dicts, write_part
from tests.llm.corpora import DOCUMENTS_SCHEMA, documents, edge_case_rows, random_text

GUESSER = PasswordStrengthEstimator(["horse", "battery"])


@pytest.mark.parametrize(
    "value, reading",
    [
        ("Horse14.07.1989", "word+date"),
        ("B4tt3ry2024", "word+date"),
        ("x7Qx7Qx7Qx7Q", "repeat"),
        ("zxcvbnmhorse", "walk+word"),
        ("1qazxsw2", "walk"),
        ("k9#Vmz", "brute"),
        ("", ""),
    ],
)
def test_min_cost_segmentation_identifies_patterns(value, reading):
    assert (
        "+".join(segment.pattern for segment in GUESSER.cheapest(value)[1]) == reading
    )


def test_cost_is_minimal_over_all_segmentations():
    rng = random.Random(0)
    for _ in range(300):
        value = "".join(
            rng.choices(
                [
                    "horse",
                    "1999",
                    "010203",
                    "asdf",
                    "aaa",
                    "Q",
                    "7",
                    "!",
                    "é",
                    "İ",
                    "p@ss",
                ],
                k=4,
            )
        )
        candidates = [segment[1:] for segment in GUESSER.pieces(value)]
        candidates += [
            (a, b, sum(map(brute_force_bits, value[a:b])))
            for b in range(len(value) + 1)
            for a in range(b)
        ]

        @cache
        def min_cost(end):
            return (
                min(
                    min_cost(a) + SEGMENT_PENALTY_BITS + bits
                    for a, b, bits in candidates
                    if b == end
                )
                if end
                else -SEGMENT_PENALTY_BITS
            )

        cost, segments = GUESSER.cheapest(value)
        assert cost == pytest.approx(min_cost(len(value)))
        assert (
            "".join(value[segment.start : segment.end] for segment in segments) == value
        )


def test_reports_values_in_credential_context_unless_trivially_guessable(spark):
    cases = {
        "😀 pwd: 'Horse 14.07.1989!'": [("weak", "Horse 14.07.1989!")],
        "db://app:k9$Vm!z2Lq#8xR@host/name": [("strong", "k9$Vm!z2Lq#8xR")],
        "My password is Battery1987x.": [("weak", "Battery1987x")],
        "The secret: horse. pwd=xxxxxxxxxxxx": [],
        "password = changeme": [("assign", "password = changeme")],
    }
    texts = list(cases)
    for row in collect_dicts(
        scan_secrets(documents(spark, list(enumerate(texts))), ["horse", "battery"])
    ):
        text = texts[row["doc_id"]]
        assert [
            (finding["kind"], text[finding["start"] : finding["end"]])
            for finding in row["findings"]
        ] == cases[text]


def test_assignment_span_includes_name_but_only_value_is_measured_and_scored(spark):
    (row,) = collect_dicts(
        scan_secrets(
            documents(spark, [(1, f"😀 Token = '{'ab12' * 8}' password=1234567")])
        )
    )
    findings = [
        finding for finding in row["findings"] if finding["kind"] in ("assign", "hex")
    ]
    assert [
        (finding["kind"], finding["start"], finding["end"]) for finding in findings
    ] == [("assign", 2, 43), ("hex", 11, 43)]
    assert [finding["value_start"] for finding in findings] == [11, 11]
    assert findings[0]["guess_bits"] == findings[1]["guess_bits"]


def test_known_secret_formats_match_regex_reference(spark, tmp_path):
    rng = random.Random(1)
    parts = [
        "Token",
        "API_key",
        "paſsword",
        "secret",
        "=",
        ": ",
        '"',
        " ",
        "é😀",
        "AKIA",
        "Z9" * 4,
        "ab12" * 5,
        "\n",
    ]
    rows = [
        (doc_id, "".join(rng.choices(parts, k=60))) for doc_id in range(200)
    ] + edge_case_rows()
    rows.append((2000, random_text(0, 50_000) + " token=" + rng.randbytes(5_000).hex()))
    rules = [
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            8,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    expected = []
    for doc_id, text, *_ in rows:
        spans = sorted(
            (match.start(), rule_index, kind, match.end())
            for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        serialized = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
        counts = {f"n_{kind}": serialized.count(kind) for kind, *_ in rules}
        expected.append(
            {
                "doc_id": doc_id,
                **counts,
                "base_sha256": hashlib.sha256(serialized.encode()).hexdigest(),
            }
        )
    write_part(tmp_path, "documents", DOCUMENTS_SCHEMA, rows)
    assert_same_rows(
        queries.secret_spans(spark, str(tmp_path)).select(*expected[0]), expected
    )


def test_words_are_ranked_by_corpus_frequency(spark):
    docs = documents(
        spark, [(1, "Bee, bee; ant 1234 cat"), (None, "BEE cat ox"), (3, None)]
    )
    assert get_frequent_words(docs) == ["bee", "cat", "ant"]
    assert get_frequent_words(docs, size=1) == ["bee"]


def test_empty_table_has_no_findings(spark):
    docs = documents(spark, [])
    assert scan_secrets(docs, get_frequent_words(docs)).count() == 0
