"""Edits and uploads that change the stored activities, read back after each call."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.test_changes import ACTS, EDITS, _act, _edit
from tests.test_payloads import UPLOADS, _activity, _upload
from vitals.plans.activity_store import add_uploads, apply_activity_edits, open_store

TS = dt.datetime

# Activities, edits and uploads below are made up for the test.


@pytest.fixture()
def store(spark, scratch):
    rows = [_act(1, 10, TS(2024, 1, 1, 7)), _act(2, 10, TS(2024, 1, 2, 7)), _act(3, 20, TS(2024, 2, 3, 7)), _act(4, 20, TS(2024, 3, 3, 7))]
    links = spark.createDataFrame([("g1", 1), ("g2", 2), ("g3", 3)], "gear_id string, activity_id bigint")
    return open_store(spark, f"{scratch}/store", spark.createDataFrame(rows, ACTS), links)


@pytest.fixture()
def types(spark):
    return spark.createDataFrame([(1, "running", None), (2, "cycling", None)], "type_id int, type_key string, parent_type_id int")


def _names(store):
    return {r.activity_id: (r.activity_name, r.activity_type) for r in store.read("activities").collect()}


def test_each_edit_applies_to_what_earlier_ones_left(spark, store, types):
    day = lambda d: TS(2024, 5, d)
    cases = [
        (_edit(1, 10, 1, "rename", day(1), name="First"), "applied", False),
        (_edit(2, 10, 1, "rename", day(2), name=" Second "), "applied", True),
        (_edit(3, 10, 1, "rename", day(3), name="  "), "no_name", False),
        (_edit(4, 10, 1, "retype", day(3), key=" Cycling"), "applied", True),
        (_edit(5, 10, 1, "retype", day(4), key="flying"), "unknown_type", False),
        (_edit(6, 10, 2, "rename", day(1), name="Gone soon"), "applied", False),
        (_edit(7, 10, 2, "delete", day(2)), "applied", True),
        (_edit(8, 10, 2, "delete", day(3)), "unknown_activity", False),
        (_edit(9, 10, 2, "link_gear", day(3), gear="g9"), "unknown_activity", False),
        (_edit(10, 99, 3, "delete", day(1)), "unknown_activity", False),
        (_edit(11, 20, 3, "unlink_gear", day(1), gear="g3"), "applied", False),
        (_edit(12, 20, 3, "link_gear", day(1), gear="g3"), "applied", True),
        (_edit(13, 20, 3, "link_gear", day(1)), "no_gear", False),
        (_edit(14, 20, None, "create", day(1), start="2024-04-01T08:00:00.00"), "applied", True),
        (_edit(15, 20, None, "create", day(1), start="soon"), "no_start", False),
        (_edit(16, 20, 3, "paint", day(1)), "unknown_action", False),
        (_edit(17, 20, 3, "rename", day(1), name="Twice"), "applied", True),
    ]
    edits = spark.createDataFrame([c[0] for c in cases] + [cases[-1][0]], EDITS)
    untouched = store.parts("activities")["2024-03"]
    found = {r.edit_id: (r.outcome, r.in_force) for r in apply_activity_edits(store, edits, types).collect()}
    assert found == {c[0][0]: c[1:] for c in cases}
    after = _names(store)
    assert after == {1: ("Second", "cycling"), 3: ("Twice", "running"), 4: ("Run", "running"), 5: ("Manual Activity", "running")}
    assert sorted(map(tuple, store.read("gear_links").collect())) == [("g1", 1), ("g3", 3)]
    assert {r.edit_id for r in store.read("rejected_edits").collect()} == {c[0][0] for c in cases if c[1] != "applied"}
    assert store.parts("activities")["2024-03"] == untouched and sorted(store.parts("activities")) == ["2024-01", "2024-02", "2024-03", "2024-04"]

    parts = store.parts("activities")
    assert {r.edit_id: (r.outcome, r.in_force) for r in apply_activity_edits(store, edits, types).collect()} == found
    assert store.parts("activities") == parts
    apply_activity_edits(store, spark.createDataFrame([_edit(20, 20, 4, "rename", day(9), name="Later"), cases[0][0]], EDITS), types)
    assert _names(store) == after | {4: ("Later", "running")}
    assert store.read("edit_log").count() == len(cases) + 1


def test_uploads_rewrite_only_their_months(spark, store):
    rows = [
        _upload(1, TS(2024, 6, 1), _activity(50, 10, "2024-01-09 07:00:00")),
        _upload(2, TS(2024, 6, 2), _activity(51, 10, "2024-01-01 07:00:00")),
        _upload(3, TS(2024, 6, 3), _activity(4, 30, "2024-01-05 07:00:00")),
        (4, TS(2024, 6, 4), "f.json", "not json"),
    ]
    uploads = spark.createDataFrame(rows, UPLOADS)
    before = store.parts("activities")
    rejected = {r.activity_id: r.reject_reason for r in add_uploads(store, uploads)[1].collect()}
    assert rejected == {51: "identity_exists", 4: "id_exists"}
    assert sorted(_names(store)) == [1, 2, 3, 4, 50]
    assert [r.reason for r in store.read("quarantine").collect()] == ["not_json"]
    after = store.parts("activities")
    assert {m for m in after if after[m] != before.get(m)} == {"2024-01"}
    add_uploads(store, uploads)
    assert store.parts("activities") == after and store.read("quarantine").count() == 1
