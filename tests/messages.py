"""Builders for synthetic queue messages used in tests."""

import json


def event_record(key="land/a.csv", size=10, time="2025-03-01T00:00:00Z", **overrides):
    return {
        "awsRegion": "zz-north-1",
        "eventTime": time,
        "userIdentity": {"principalId": "test:feeder"},
        "s3": {"bucket": {"name": "raw-landing"}, "object": {"key": key, "size": size}},
        **overrides,
    }


def records_body(*records):
    return json.dumps({"Records": records})


def detail_body(
    key="land/a.csv",
    size=10,
    time="2025-03-01T00:00:00Z",
    bucket="raw-landing",
    kind="Object Created",
):
    detail = {
        "bucket": {"name": bucket},
        "requester": "feeder",
        "object": {"key": key, "size": size},
    }
    return json.dumps(
        {
            "source": "aws.s3",
            "detail-type": kind,
            "time": time,
            "region": "zz-north-1",
            "detail": detail,
        }
    )
