"""Applying edit requests: renames, type changes, deletes, gear links, manual and uploaded activities."""

from __future__ import annotations

import datetime as dt
import json
from random import Random

import pytest

from vitals.operators.activities import ACTIVITY_COLUMNS, personal_records
from vitals.operators.changes import (
    append_manual_activities,
    append_new_activities,
    apply_gear_defaults,
    apply_gear_changes,
    delete_activities,
    manual_activities,
    update_activities,
)
from vitals.operators.uploads import uploaded_activities

TS = dt.datetime
ACTS = (
    "activity_id bigint, athlete_id bigint, start_time timestamp_ntz, activity_name string, activity_type string, "
    "duration_min double, vigorous_minutes bigint, moderate_minutes bigint, duration_s double, distance_m double, "
    "calories double, average_hr double, device_id bigint"
)
EDITS = (
    "edit_id bigint, athlete_id bigint, activity_id bigint, action string, new_name string, new_type_key string, "
    "gear_id string, start_local string, time_zone string, duration_min double, distance_km double, requested_at timestamp"
)


# Activities, edits and uploads below are made up for the test.


def _act(aid, athlete, start, name="Run", typ="running"):
    return (aid, athlete, start, name, typ, 30.0, 5, 5, 1800.0, 5000.0, 300.0, 140.0, 9)


def _edit(eid, athlete, aid, action, when, name=None, key=None, gear=None, **kw):
    return (eid, athlete, aid, action, name, key, gear, kw.get("start"), kw.get("zone"), kw.get("minutes"),
            kw.get("km"), when)


@pytest.fixture()
def activities(spark):
    return spark.createDataFrame(
        [_act(1, 10, TS(2024, 1, 1, 7)), _act(2, 10, TS(2024, 1, 2, 7)), _act(3, 20, TS(2024, 1, 3, 7))], ACTS
    )


@pytest.fixture()
def types(spark):
    return spark.createDataFrame([(1, "running", None), (19, "strength_training", 7)], "type_id int, type_key string, parent_type_id int")


def test_updates_apply_last_valid_edit(spark, activities, types):
    edits = spark.createDataFrame(
        [
            _edit(1, 10, 1, "rename", TS(2024, 2, 1), name="  Morning Run "),
            _edit(2, 10, 1, "rename", TS(2024, 2, 2), name="   "),
            _edit(2, 10, 1, "rename", TS(2024, 2, 2), name="   "),
            _edit(3, 10, 1, "retype", TS(2024, 2, 3), key=" Strength_Training"),
            _edit(4, 10, 1, "retype", TS(2024, 2, 4), key="unknown_type"),
            _edit(5, 99, 2, "rename", TS(2024, 2, 5), name="Not yours"),
            _edit(6, 20, 3, "rename", TS(2024, 2, 6), name="First"),
            _edit(7, 20, 3, "rename", TS(2024, 2, 6), name="Second"),
        ],
        EDITS,
    )
    out = {r["activity_id"]: r for r in update_activities(activities, edits, types).collect()}
    assert (out[1]["activity_name"], out[1]["activity_type"]) == ("Morning Run", "strength_training")
    assert out[2]["activity_name"] == "Run"
    assert out[3]["activity_name"] == "Second"
    assert len(out) == 3


def test_delete_is_owner_checked_and_repeatable(spark, activities):
    edits = spark.createDataFrame(
        [_edit(1, 10, 1, "delete", TS(2024, 2, 1)), _edit(1, 10, 1, "delete", TS(2024, 2, 1)),
         _edit(2, 10, 3, "delete", TS(2024, 2, 1)), _edit(3, 10, 99, "delete", TS(2024, 2, 1))],
        EDITS,
    )
    once = delete_activities(activities, edits)
    assert sorted(r["activity_id"] for r in once.collect()) == [2, 3]
    assert sorted(map(tuple, delete_activities(once, edits).collect())) == sorted(map(tuple, once.collect()))


def test_gear_links_follow_the_last_edit(spark, activities):
    links = spark.createDataFrame([("g1", 1), ("g1", 1), ("g2", 2), ("g3", 3)], "gear_id string, activity_id bigint")
    edits = spark.createDataFrame(
        [
            _edit(1, 10, 1, "unlink_gear", TS(2024, 2, 1), gear="g1"),
            _edit(2, 10, 1, "link_gear", TS(2024, 2, 2), gear="g1"),
            _edit(3, 10, 2, "unlink_gear", TS(2024, 2, 1), gear="g2"),
            _edit(4, 10, 1, "link_gear", TS(2024, 2, 1), gear="g9"),
            _edit(5, 99, 3, "unlink_gear", TS(2024, 2, 1), gear="g3"),
            _edit(6, 10, 1, "link_gear", TS(2024, 2, 1), gear=None),
        ],
        EDITS,
    )
    got = sorted(map(tuple, apply_gear_changes(links, edits, activities).collect()))
    assert got == [("g1", 1), ("g3", 3), ("g9", 1)]


def test_manual_activities_defaults_and_fresh_ids(spark, activities):
    edits = spark.createDataFrame(
        [
            _edit(100, 10, None, "create", TS(2024, 2, 1), name=" Ride ", key="cycling", start="2024-02-01T18:36:44.00",
                  zone="Asia/Tokyo", minutes=45.0, km=14.5),
            _edit(105, 10, None, "create", TS(2024, 2, 1), name="  ", start="2024-02-02T07:00:00.00", zone=" "),
            _edit(105, 10, None, "create", TS(2024, 2, 1), name="  ", start="2024-02-02T07:00:00.00", zone=" "),
        ],
        EDITS,
    )
    manual = manual_activities(edits)
    rows = {r["edit_id"]: r for r in manual.collect()}
    assert rows[100]["activity_name"] == "Ride" and rows[100]["distance_m"] == 14500.0
    assert rows[100]["start_time"] == TS(2024, 2, 1, 18, 36, 44) and rows[100]["duration_s"] == 2700.0
    r = rows[105]
    assert (r["activity_name"], r["activity_type"], r["duration_min"], r["distance_m"], r["time_zone"]) == (
        "Manual Activity", "running", 60.0, 5000.0, "UTC")
    out = append_manual_activities(activities, manual)
    ids = [x["activity_id"] for x in out.collect()]
    assert len(ids) == len(set(ids)) == 5


UPLOADS = "upload_id bigint, received_at timestamp, file_name string, payload string"


def _upload(i, received, aid, owner, start, name="Up"):
    body = {"activityId": aid, "ownerId": owner, "startTimeLocal": start, "activityName": name,
            "activityType": {"typeKey": "running"}, "duration": 600.0}
    return (i, received, f"{i}.json", json.dumps(body))


def test_append_new_activities_rejects_known_sessions(spark, activities):
    uploads = spark.createDataFrame(
        [
            _upload(1, TS(2024, 3, 1), 1, 10, "2024-01-01 07:00:00"),
            _upload(2, TS(2024, 3, 2), 50, 10, "2024-01-01 07:00:00"),
            _upload(3, TS(2024, 3, 3), 60, 10, "2024-03-01 07:00:00"),
            _upload(4, TS(2024, 3, 1), 61, 10, "2024-03-01 07:00:00"),
            _upload(5, TS(2024, 3, 5), 61, 10, "2024-03-01 07:00:00", name="Resent"),
            _upload(6, TS(2024, 3, 5), 70, 20, "2024-03-02 07:00:00"),
        ],
        UPLOADS,
    )
    out, rejected = append_new_activities(activities, uploaded_activities(uploads))
    added = {r["activity_id"]: r for r in out.where("added").collect()}
    assert set(added) == {61, 70}
    assert added[61]["activity_name"] == "Resent"
    assert out.where("not added").count() == 3
    assert {r["activity_id"] for r in rejected.collect()} == {1, 50, 60}
    again, _ = append_new_activities(out.drop("added"), uploaded_activities(uploads))
    assert again.where("added").count() == 0
    assert again.count() == out.count()
    assert out.columns == [*ACTIVITY_COLUMNS, "added"]


def _defaults_in_turn(defaults, requests, owned, types):
    """The requests applied one after the other."""
    held = {(d.athlete_id, d.type_id): d.gear_id for d in defaults}
    for r in sorted(set(requests), key=lambda r: (r.requested_at, r.request_id)):
        key = (r.athlete_id, r.type_id)
        if r.action != "set_default" or r.type_id is None or r.gear_id is None:
            continue
        if r.default_gear is False:
            if held.get(key) == r.gear_id:
                del held[key]
        elif (r.gear_id, r.athlete_id) in owned and r.type_id in types:
            held[key] = r.gear_id
    return sorted((*key, gear) for key, gear in held.items())


def test_gear_defaults_equal_requests_in_turn(spark):
    # Requests made up for the test: few athletes, types and items, so that many of them meet.
    random = Random(3)
    defaults = [(a, t, f"g{a}") for a in range(8) for t in (1, 2)] + [(0, 1, "g0")]
    requests = [
        (i, a, random.choice(["set_default"] * 5 + ["open_plan"]), random.choice([1, 2, 3, 9, None]), random.choice([f"g{a}", f"h{a}", "g1", None]), random.choice([True, False, False, None]), TS(2024, 1, random.randint(1, 9)))
        for i in range(400)
        for a in [random.randrange(8)]
    ]
    requests += requests[:50]
    owned = [(f"{g}{a}", a) for g in "gh" for a in range(8)]
    tables = [
        spark.createDataFrame(defaults, "athlete_id bigint, type_id bigint, gear_id string"),
        spark.createDataFrame(requests, "request_id bigint, athlete_id bigint, action string, type_id bigint, gear_id string, default_gear boolean, requested_at timestamp"),
        spark.createDataFrame(owned, "gear_id string, athlete_id bigint"),
        spark.createDataFrame([(1,), (2,), (3,)], "type_id int"),
    ]
    expected = _defaults_in_turn(tables[0].collect(), tables[1].collect(), set(owned), {1, 2, 3})
    found = apply_gear_defaults(*tables)
    assert sorted(map(tuple, found.collect())) == expected and len(expected) > 8
    assert sorted(map(tuple, apply_gear_defaults(found, *tables[1:]).collect())) == expected


def test_personal_records_by_hand(spark):
    # Activities made up for the test, with ties, nulls and an unknown type.
    rows = [
        (1, 10, TS(2024, 1, 2), "Running", 900.0, 5000.0),
        (2, 10, TS(2024, 1, 1), "trail", 900.0, 4000.0),
        (3, 10, TS(2024, 1, 1), "trail", 900.0, float("nan")),
        (4, 10, TS(2024, 1, 3), "odd", None, 0.0),
        (5, 10, TS(2025, 1, 1), "running", 9999.0, 99999.0),
        (6, 20, TS(2024, 1, 1), "odd", 1.0, None),
    ]
    acts = spark.createDataFrame(rows, "activity_id bigint, athlete_id bigint, start_time timestamp_ntz, activity_type string, duration_s double, distance_m double")
    types = spark.createDataFrame([(1, "running", None), (2, "trail", 1)], "type_id int, type_key string, parent_type_id int")
    assert sorted(map(tuple, personal_records(acts, types, TS(2024, 6, 1)).collect())) == [
        (10, "running", "distance", 5000.0, 1, TS(2024, 1, 2)),
        (10, "running", "duration", 900.0, 2, TS(2024, 1, 1)),
        (20, "unknown", "duration", 1.0, 6, TS(2024, 1, 1)),
    ]
