from lakedock import model
from lakedock.operators import arrivals
from lakedock.operators.arrivals import LandingZone
from lakedock.plans.arrivals import (
    quarantine_table,
    write_to_quarantine,
    register_new_files,
)
from lakedock.plans.registry import Registry
from tests.helpers import assert_same_rows, day, make_df
from tests.messages import detail_body, event_record, records_body

# Synthetic message bodies covering each kind of malformed input, mapped to the rejection reason (None if valid).
EXPECTED_REASONS = {
    records_body(event_record()): None,
    f" \n{records_body()} ": None,
    detail_body(): None,
    '{"records": 1}': None,
    "": "not_json",
    "null": "not_json",
    "[{}]": "not_json",
    "{'Records': []}": "not_json",
    '{"Records": [],}': "not_json",
    '{"size": NaN}': "not_json",
    "{} trailing": "not_json",
    "{}, {}": "not_json",
    "{}, 1]": "not_json",
    records_body(event_record())[:-5]: "not_json",
    '{"Records": null}': "records_not_list",
    '{"Records": "[]"}': "records_not_list",
    '{"Records": {}}': "records_not_list",
    records_body(event_record(), None): "missing_field",
    records_body(7): "missing_field",
    records_body(event_record(s3="flat")): "missing_field",
    records_body(
        event_record(size="10"), event_record(awsRegion=None)
    ): "missing_field",
    records_body(event_record(), event_record(size="10")): "bad_value",
    records_body(event_record(size=10.0)): "bad_value",
    records_body(event_record(size=True)): "bad_value",
    records_body(event_record(size=2**63)): "bad_value",
    records_body(event_record(key=5)): "bad_value",
    records_body(event_record(time="2025-03-01T00:00:00")): "bad_value",
    records_body(event_record(time="2025-02-30T00:00:00Z")): "bad_value",
}


def inspect_bodies(spark, bodies):
    return arrivals.parse_messages(
        make_df(
            spark,
            model.QUEUE_MESSAGES_SCHEMA,
            [(body, day(0), body) for body in bodies],
        )
    )


def test_malformed_messages_get_expected_rejection_reason(spark):
    assert (
        dict(inspect_bodies(spark, EXPECTED_REASONS).select("body", "reason").collect())
        == EXPECTED_REASONS
    )


def test_valid_records_in_malformed_message_are_not_extracted(spark):
    events = arrivals.extract_record_events(inspect_bodies(spark, EXPECTED_REASONS))
    assert [row.message_id for row in events.collect()] == [
        records_body(event_record())
    ]


def test_landing_filter_requires_exact_bucket_prefix_and_event_type(spark):
    matching = [
        detail_body("land/a+%2B.csv"),
        detail_body("land/b", size="10", time="soon"),
    ]
    non_matching = [
        detail_body(key)
        for key in ("Land/a", "landing/a", "archive/land/a", "land%2Fa")
    ]
    non_matching += [
        detail_body(bucket="Raw-landing"),
        detail_body(kind="Object Deleted"),
        records_body(event_record()),
        "{",
    ]
    events = arrivals.filter_landing_events(
        inspect_bodies(spark, matching + non_matching), LandingZone()
    )
    assert_same_rows(
        events.select("key_path", "file_size", "created"),
        [
            {"key_path": "land/a +.csv", "file_size": 10, "created": day(0)},
            {"key_path": "land/b", "file_size": None, "created": None},
        ],
    )


def test_file_registration_deduplicates_across_message_formats_and_runs(
    spark, warehouse
):
    duplicates = [
        records_body(event_record("land/a+b", 5, "2025-03-01T02:00:00+02:00"))
    ] * 2 + [detail_body("land/a%20b", 7)]
    later_event = detail_body("land/a+b", None, "2025-03-01T00:00:01Z")
    messages = inspect_bodies(
        spark, [*duplicates, later_event, detail_body(time="soon")]
    )
    assert_same_rows(
        register_new_files(warehouse, messages, LandingZone(), "job").select(
            "created", "file_size", "announcements"
        ),
        [
            {"created": day(0), "file_size": 7, "announcements": 3},
            {"created": day(0, 1), "file_size": None, "announcements": 1},
        ],
    )
    assert register_new_files(warehouse, messages, LandingZone(), "job").isEmpty()
    assert sorted(row.id for row in Registry(warehouse).read().collect()) == [1, 2]


def test_quarantine_counts_message_redeliveries(spark, warehouse):
    write_to_quarantine(
        quarantine_table(warehouse), inspect_bodies(spark, ["{", "{", "}"])
    )
    write_to_quarantine(quarantine_table(warehouse), inspect_bodies(spark, ["{", "{}"]))
    assert dict(
        quarantine_table(warehouse).read().select("body", "deliveries").collect()
    ) == {"{": 3, "}": 1}
