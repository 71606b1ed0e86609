from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from lakedock import model
from lakedock.operators import lifecycle
from lakedock.operators.routing import pending_files
from lakedock.plans.registry import Registry, Run
from tests.helpers import assert_same_rows, day, collect_dicts, make_df, registry_row


@pytest.fixture
def registry_of(spark, warehouse):
    def make_registry(*rows):
        return Registry(warehouse).adopt(
            warehouse.stage(make_df(spark, model.FILE_REGISTRY_SCHEMA, list(rows)))
        )

    return make_registry


def get_states_by_id(registry):
    return dict(registry.read().select("id", "state").collect())


@pytest.mark.parametrize(
    ("present", "expected"),
    [
        ([], (0, 0, False, "emptyentries", "wronginput")),
        (["Registered", "running", "Ready"], (0, 1, True, "hasentries", "hasentries")),
        (
            ["Registered", "Running", "Registered "],
            (1, 1, False, "hasentries", "hasentries"),
        ),
    ],
)
def test_run_readiness_requires_pending_files_and_none_running(
    spark, present, expected
):
    assert lifecycle.check_run_readiness(
        make_df(spark, "state string", [(state,) for state in present])
    ).collect() == [expected]


def test_successive_claims_take_oldest_files_without_overlap(registry_of):
    pending_rows = [registry_row(n, "a", created=day(-n)) for n in range(1, 4)]
    registry = registry_of(*pending_rows, registry_row(4, "a", state="Hold"))
    claims = [
        {row.id for row in registry.claim_next(Run(), size=2).collect()}
        for _ in range(3)
    ]
    assert claims == [{2, 3}, {1}, set()]
    assert get_states_by_id(registry) == {
        1: "Running",
        2: "Running",
        3: "Running",
        4: "Hold",
    }


def test_claim_retries_after_concurrent_claim(registry_of):
    registry = registry_of(registry_row(1, "a"), registry_row(2, "b"))
    concurrent_runs = [Run("rival")]

    def select_files(registry_df):
        if concurrent_runs:
            registry.claim_next(concurrent_runs.pop(), size=1)
        return pending_files(registry_df)

    assert [row.id for row in registry.claim(select_files, Run("ours")).collect()] == [
        2
    ]
    assert dict(registry.read().select("id", "job_id").collect()) == {
        1: "rival",
        2: "ours",
    }


def test_deleted_file_ids_are_not_reused(spark, registry_of):
    registry = registry_of(registry_row(41, "a"))
    for expected_ids in ({42, 43}, {44, 45}):
        registry.update(registry.read().withColumn("state", F.lit("Deleted")))
        registry.register(
            lambda _: make_df(
                spark, model.FILE_REGISTRY_SCHEMA, [registry_row(0, "a")] * 2
            ),
            "job",
        )
        assert set(get_states_by_id(registry)) == expected_ids


def test_deletion_is_terminal_and_updates_are_idempotent(spark, registry_of):
    registry = registry_of(*(registry_row(n, "a", job_id="old") for n in (1, 2, 3)))
    changes = [
        (1, 1, "Deleted", "j", day(1)),
        (2, 1, "Ready", "j", day(2)),
        (5, 9, "Ready", "j", day(1)),
    ]
    changes += [(4, 2, "Failed", None, day(1)), (3, 2, "Running", "j", day(1))]
    updates_df = lifecycle.get_latest_states(
        make_df(spark, model.STATE_CHANGES_SCHEMA, changes)
    ).withColumnRenamed("file_id", "id")
    for _ in range(2):
        registry.update(updates_df)
        assert sorted(
            registry.read().select("id", *lifecycle.STATE_COLUMNS).collect()
        ) == [
            (2, "Failed", None, day(1)),
            (3, "Registered", "old", None),
        ]


def test_requeues_only_files_inactive_beyond_timeout(registry_of):
    registry = registry_of(
        registry_row(1, "a", state="Running", last_updated=day(1, -3600)),
        registry_row(2, "a", state="Running", last_updated=day(1, -3601)),
        registry_row(3, "a", state="Ready"),
        registry_row(4, "a", state="Failed"),
    )
    registry.requeue_stuck(day(1), timedelta(hours=1))
    assert get_states_by_id(registry) == {
        1: "Running",
        2: "Registered",
        3: "Registered",
        4: "Failed",
    }
    after_first_requeue = collect_dicts(registry.read())
    registry.requeue_stuck(day(1), timedelta(hours=1))
    assert_same_rows(registry.read(), after_first_requeue)
