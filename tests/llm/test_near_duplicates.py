import math
import random

import numpy as np
import pytest

from lakedock.llm import shingles
from lakedock.llm.components import connected_components
from lakedock.llm.near_duplicates import find_duplicate_clusters, select_representatives
from lakedock.llm.scratch import workspace
from lakedock.llm.weighted_minhash import consistent_samples
from tests.helpers import assert_same_rows, to_multiset, collect_dicts, make_df
from tests.llm import plain
from tests.llm.corpora import documents, edge_case_rows, random_text, random_words


def make_near_duplicates(seed, size):
    """Generate texts by changing up to three words of an earlier text, so many pairs are near the threshold."""
    rng = random.Random(seed)
    texts = [random_words(seed, 110)]
    while len(texts) < size:
        text = list(rng.choice(texts))
        for _ in range(rng.randint(0, 3)):
            text[rng.randrange(len(text))] = random_words(rng.random(), 1)[0]
        texts.append(text)
    return [" ".join(text) for text in texts]


@pytest.mark.parametrize("size", [3, 40, 20_000])
def test_minhash_collision_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    num_samples = 3_000 if size < 1_000 else 600
    weights_a, weights_b = rng.gamma(2, 3, (2, size))
    features = np.tile(np.arange(size, dtype=np.uint64), 2)
    samples = consistent_samples(
        features,
        np.concatenate([weights_a, weights_b]),
        np.array([0, size, 2 * size]),
        num_samples,
    )
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert (samples[0] == samples[1]).mean() == pytest.approx(
        similarity, abs=1.6 / math.sqrt(num_samples)
    )


def test_connected_components_handles_chain_star_and_duplicate_edges(spark):
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(100, n) for n in range(101, 150)]
        + [(200, 201), (201, 200), (300, 300)]
    )
    with workspace(spark) as materialize:
        actual = collect_dicts(
            connected_components(make_df(spark, "a long, b long", edges), materialize)
        )
    components = {
        frozenset(row["node"] for row in actual if row["label"] == other["label"])
        for other in actual
    }
    assert components == set(
        plain.groups({node for edge in edges for node in edge}, edges).values()
    )
    assert len(actual) == 114


@pytest.mark.parametrize("tile_features", [10**6, 3_000])
def test_clusters_match_all_pairs_reference_for_any_tile_size(
    spark, monkeypatch, tile_features
):
    monkeypatch.setattr(shingles, "RANGE_BYTES", 50_000)
    boilerplate = random_text("boilerplate", 60)
    texts = (
        make_near_duplicates(1, 70)
        + make_near_duplicates(2, 25)
        + [f"{boilerplate} {random_text(n // 2, 40)}" for n in range(30)]
    )
    texts += [
        "Short one.",
        "short, ONE",
        "short two",
        "la " * 300,
        "la " * 280,
        "la " * 100,
        "!!!",
    ]
    texts.append(random_text("long", 29_000))
    rows = list(enumerate(texts)) + edge_case_rows()
    docs = documents(spark, rows)
    clusters = find_duplicate_clusters(docs, tile_features=tile_features)

    expected, cluster_count = plain.duplicate_classes(rows)
    assert_same_rows(clusters.select("doc_id", "class_id"), expected)
    representatives = collect_dicts(select_representatives(docs, clusters))
    assert len(representatives) == cluster_count and to_multiset(
        representatives
    ) <= to_multiset(docs)
    assert {row["doc_id"] for row in representatives} == {
        row["class_id"] for row in expected
    }


@pytest.mark.parametrize("partitions", [1, 5])
def test_finds_near_duplicate_of_text_with_many_exact_duplicates(spark, partitions):
    original = random_words("original", 154)
    similar = original[:-9]
    dissimilar = original[:70] + random_words("ending", 84)
    rows = list(
        enumerate(" ".join(text) for text in [original] * 2_000 + [similar, dissimilar])
    )
    clusters = find_duplicate_clusters(documents(spark, rows).repartition(partitions))

    expected, cluster_count = plain.duplicate_classes(rows)
    assert cluster_count == 2
    assert_same_rows(clusters.select("doc_id", "class_id"), expected)


@pytest.mark.parametrize("size", [20, 1_500])
def test_near_duplicates_form_one_cluster_at_any_size(spark, size):
    original = random_words("original", 110)
    texts = [random_text("original", 110)]
    for doc_id in range(1, size):
        edit_positions = random.Random(doc_id).sample(range(110), 2)
        texts.append(
            " ".join(
                f"edit{doc_id}" if i in edit_positions else word
                for i, word in enumerate(original)
            )
        )
    texts.append(" ".join(original[:80] + random_words("ending", 30)))
    clusters = find_duplicate_clusters(documents(spark, list(enumerate(texts))))
    assert sorted(clusters.groupBy("class_id").count().collect()) == [
        (0, size),
        (size, 1),
    ]


def test_common_footer_is_downweighted(spark):
    texts = [
        f"{random_text(seed, 80)} {random_text('footer', 40)}" for seed in range(100)
    ] + [random_text(0, 80)]
    clusters = find_duplicate_clusters(documents(spark, list(enumerate(texts))))
    assert clusters.filter("doc_id != class_id").select(
        "doc_id", "class_id"
    ).collect() == [(100, 0)]


def test_representative_is_deterministic_for_same_id_and_text(spark):
    docs = documents(
        spark, [(1, None, "fr"), (1, None, "de"), (1, None, "en"), (2, "")]
    )
    assert [
        row["lang"]
        for row in collect_dicts(
            select_representatives(docs, find_duplicate_clusters(docs))
        )
    ] == ["de"]
