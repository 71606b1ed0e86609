import random
import re
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from lakedock.llm import queries
from lakedock.llm.mixing import CorpusMixer
from lakedock.llm.quotas import capped_targets, min_cost_max_flow, repetition_cost
from tests.helpers import assert_same_rows, to_multiset, collect_dicts, write_part
from tests.llm.corpora import DOCUMENTS_SCHEMA, documents, edge_case_rows, random_text


def test_capped_targets_redistributes_excess_until_no_source_exceeds_its_cap():
    sizes = {"a": 1, "b": 12, "c": 87, "empty": 0, None: 5}
    weights = {"a": 1, "b": 1, "c": 1, "empty": 2}
    assert capped_targets(sizes, weights, 100, 3) == {
        "a": 3,
        "b": 36,
        "c": 61,
        "empty": 0,
        None: 0,
    }


def test_min_cost_max_flow_matches_brute_force_optimum():
    rng = random.Random(0)
    patterns = [("a",), ("b",), ("a", "b"), ("b", None), ("a", None)]
    for _ in range(60):
        capacities = {pattern: rng.randint(1, 3) for pattern in rng.sample(patterns, 3)}
        quotas = {source: rng.randint(0, 4) for source in ("a", "b", None)}
        arcs = [(pattern, source) for pattern in capacities for source in pattern]

        def score_flow(arc_flows):
            outflow, inflow = Counter(), Counter()
            for (pattern, source), num_words in zip(arcs, arc_flows):
                outflow[pattern] += num_words
                inflow[source] += num_words
            is_feasible = all(outflow[p] <= 2 * capacities[p] for p in outflow) and all(
                inflow[s] <= quotas[s] for s in inflow
            )
            cost = sum(
                repetition_cost(i // capacities[p] + 1)
                for p in outflow
                for i in range(outflow[p])
            )
            return is_feasible, sum(arc_flows), -cost

        flow = min_cost_max_flow(capacities, quotas, max_epochs=2)
        best_score = max(
            map(score_flow, product(*(range(quotas[source] + 1) for _, source in arcs)))
        )
        assert (
            score_flow([flow[pattern].get(source, 0) for pattern, source in arcs])
            == best_score
        )


def test_shared_documents_are_assigned_to_minimize_repetition(spark):
    rows = [
        (n, "word " * 10, None, "web" if n < 20 else "web,books" if n < 25 else "books")
        for n in range(30)
    ]
    mixer = CorpusMixer(
        documents(spark, rows), F.split("source", ","), carry=["source"]
    )
    assert mixer.source_sizes == {"web": 250, "books": 100}
    assignments = Counter(
        (row["document"]["source"], *row["uses"])
        for row in collect_dicts(mixer.plan({"web": 100, "books": 100}))
    )
    assert assignments == {
        ("web",): 10,
        ("web", "web"): 10,
        ("web,books", "books"): 5,
        ("books", "books"): 5,
    }


def test_each_source_is_within_one_document_of_its_target(spark, tmp_path, tiny_slices):
    rng = random.Random(0)
    skewed_sources = (
        ["hot"] * 30 + ["Z", "é", "😀", "\uffff", 'say "a"', None] * 3 + ["tiny"]
    )
    rows = [
        (n, random_text(n, rng.randint(1, 30)), None, rng.choice(skewed_sources))
        for n in range(600)
    ] + edge_case_rows()[:-1]
    rows.append((2000, "a\x0bb\xa0c\x1c d", None, "hot"))
    write_part(tmp_path, "documents", DOCUMENTS_SCHEMA, rows)
    actual = collect_dicts(queries.source_mix(spark, str(tmp_path)))

    word_pattern = re.compile(r"[^ \t-\r]+")
    expected = [
        {"doc_id": n, "source": source, "size": len(word_pattern.findall(text or ""))}
        for n, text, _, source in rows
    ]
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in actual], expected
    )
    sources = ["Z", "books", "hot", 'say "a"', "tiny", "web", "é", "\uffff", "😀", None]
    sizes = {
        source: sum(row["size"] for row in expected if row["source"] == source)
        for source in sources
    }
    targets = capped_targets(
        sizes, dict(zip(sources, [1, 2, 3] * 4)), sum(sizes.values()), 3
    )
    for source in sources:
        source_rows = [row for row in actual if row["source"] == source]
        assert all(
            (row["source_size"], row["target"])
            == (sizes[source], pytest.approx(targets[source]))
            for row in source_rows
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - targets[source])
            <= max(row["size"] for row in source_rows) / 2 + 0.5
        )
        copy_counts = [row["copies"] for row in source_rows if row["size"]]
        assert max(copy_counts) <= min(3, min(copy_counts) + 1)


def test_mix_preserves_rows_and_depends_on_seed_but_not_partitioning(spark):
    rows = [
        (n, random_text(n, 300), None, "ab"[n % 2]) for n in range(60)
    ] + edge_case_rows()

    def run_mix(num_partitions, seed):
        mixer = CorpusMixer(
            documents(spark, rows, num_partitions), F.array("source"), seed=seed
        )
        return to_multiset(mixer.mix(mixer.targets({"a": 1, "b": 4, "books": 10})))

    baseline = run_mix(1, seed=0)
    assert (
        baseline.keys() <= to_multiset(documents(spark, rows)).keys()
        and max(baseline.values()) == 2
    )
    assert baseline == run_mix(4, seed=0) != run_mix(4, seed=1)


def test_mix_samples_documents_without_a_shuffle(spark, spread_out):
    mixer = CorpusMixer(documents(spark, edge_case_rows()), F.array("source"))
    plan = mixer.mix({"web": 200})._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"\w*Exchange", plan) == ["BroadcastExchange"]


def test_empty_input_returns_empty_mix(spark, tmp_path):
    write_part(tmp_path, "documents", DOCUMENTS_SCHEMA, [])
    assert queries.source_mix(spark, str(tmp_path)).count() == 0
