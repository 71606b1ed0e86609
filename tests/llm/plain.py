"""Brute-force reference implementations of deduplication for (doc_id, text, ...) rows."""

import math
import re
from collections import Counter
from itertools import combinations
from statistics import median_low


def groups(nodes, edges):
    """Map each node to its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


def duplicate_classes(rows):
    """Cluster near-duplicates by comparing all pairs of texts. Return each row's cluster and the cluster count."""

    def count_shingles(text):
        tokens = re.findall(r"[\w😀]+", text.lower())
        return Counter(
            tuple(tokens[pos : pos + 5])
            for pos in range(max(len(tokens) - 4, 1))
            if tokens
        )

    texts = [row[1] or "" for row in rows]
    term_freq = {text: count_shingles(text) for text in texts}
    doc_freq = Counter(shingle for text in texts for shingle in term_freq[text])

    def compute_tfidf(counts):
        median = median_low([doc_freq[shingle] for shingle in counts.elements()] or [1])
        return {
            s: n * (1 + math.log((1 + len(rows)) / (1 + max(doc_freq[s], median))))
            for s, n in counts.items()
        }

    tfidf = {text: compute_tfidf(counts) for text, counts in term_freq.items()}
    total_weights = {text: sum(weights.values()) for text, weights in tfidf.items()}

    def are_near_duplicates(a, b):
        intersection = sum(
            min(tfidf[a][shingle], tfidf[b][shingle])
            for shingle in tfidf[a].keys() & tfidf[b].keys()
        )
        return intersection > 0 and intersection >= 0.8 * (
            total_weights[a] + total_weights[b] - intersection
        )

    cluster_by_text = groups(
        tfidf, (pair for pair in combinations(tfidf, 2) if are_near_duplicates(*pair))
    )
    assignments = [(row[0], cluster_by_text[text]) for row, text in zip(rows, texts)]
    min_ids = {
        cluster: min(
            (n for n, c in assignments if c is cluster and n is not None), default=None
        )
        for _, cluster in assignments
    }
    return [
        {"doc_id": doc_id, "class_id": min_ids[cluster]}
        for doc_id, cluster in assignments
    ], len(min_ids)


def remove_repeated_spans(rows, window_size):
    """Return each row's repeated spans and remaining bytes by counting every sliding window of every text."""
    texts = [(row[1] or "").encode() for row in rows]
    counts = Counter(
        text[pos : pos + window_size]
        for text in texts
        for pos in range(len(text) - window_size + 1)
    )
    expected = []
    for row, text in zip(rows, texts):
        repeat_mask = bytearray(len(text))
        for pos in range(len(text) - window_size + 1):
            if counts[text[pos : pos + window_size]] > 1:
                repeat_mask[pos : pos + window_size] = b"x" * window_size
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", repeat_mask)
        ]
        remaining_bytes = bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )
        expected.append(
            {
                "doc_id": row[0],
                "n_bytes": len(text),
                "spans": spans,
                "kept": remaining_bytes,
            }
        )
    return expected
