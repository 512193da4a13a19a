"""Repeated sessions, pages and standings, with values worked out by hand or in plain Python."""

from __future__ import annotations

import datetime as dt
import random

from tests.test_changes import ACTS
from vitals.operators.activities import recent_activities
from vitals.operators.sessions import challenge_standings, duplicate_sessions
from vitals.plans.activity_store import merge_duplicate_sessions, open_store

TS = dt.datetime
TYPES = "type_id int, type_key string, parent_type_id int"

# Activities and gear below are made up for the test.


def _act(aid, athlete, start, name=None, kind="running", distance=None):
    return (aid, athlete, start, name, kind, None, None, None, None, distance, None, None, None)


def test_merging_keeps_first_values_and_moves_gear(spark, scratch):
    new_year, february = TS(2024, 1, 1, 7), TS(2024, 2, 1, 7)
    rows = [_act(5, 10, new_year, "Later name", "running", 9.5), _act(3, 10, new_year, "", "cycling"), _act(9, 10, february, "Once"), _act(7, 20, new_year)]
    links = spark.createDataFrame([("g2", 5), ("g1", 3), ("g1", 5), ("g3", 99), ("g1", 9), ("g1", 9)], "gear_id string, activity_id bigint")
    store = open_store(spark, f"{scratch}/store", spark.createDataFrame(rows, ACTS), links)
    untouched = store.parts("activities")["2024-02"]
    found = {r.activity_id: (r.activity_name, r.activity_type, r.distance_m, r.copies, r.gear_ids) for r in merge_duplicate_sessions(store).collect()}
    assert found == {3: ("", "cycling", 9.5, 2, ["g1", "g2"]), 9: ("Once", "running", None, 1, ["g1"]), 7: (None, "running", None, 1, [])}
    assert sorted(map(tuple, store.read("gear_links").collect())) == [("g1", 3), ("g1", 9), ("g2", 3), ("g3", 99)]
    assert store.parts("activities")["2024-02"] == untouched

    parts = store.parts("activities")
    again = {r.activity_id: r.copies for r in merge_duplicate_sessions(store).collect()}
    assert again == {3: 2, 9: 1, 7: 1} and store.parts("activities") == parts

    january = store.read("activities", ["2024-01"]).unionByName(spark.createDataFrame([_act(2, 10, new_year, "Older id")], ACTS))
    store.update({"activities": january}, {"activities": ["2024-01"]})
    last = {r.activity_id: (r.activity_name, r.copies, r.gear_ids) for r in merge_duplicate_sessions(store).collect()}
    assert last == {2: ("Older id", 3, ["g1", "g2"]), 9: ("Once", 1, ["g1"]), 7: (None, 1, [])}
    assert sorted(map(tuple, store.read("merged_ids").select("activity_id", "kept_id").collect())) == [(3, 2), (5, 2)]


def test_duplicate_sessions_lists_all_ids(spark):
    at = TS(2024, 1, 1, 7)
    rows = [_act(5, 10, at), _act(3, 10, at), _act(4, 10, at, "x"), _act(6, 20, at), _act(7, 10, TS(2024, 1, 1, 8))]
    assert list(map(tuple, duplicate_sessions(spark.createDataFrame(rows, ACTS)).collect())) == [(10, at, 3, [3, 4, 5], 3)]


def test_deep_pages_continue_the_first(spark):
    rnd = random.Random(4)
    rows = [_act(i, rnd.choice([1, 1, 1, 2]), TS(2024, 3, rnd.choice([1, 1, 1, 2, 5, 9]), rnd.randint(0, 3))) for i in range(400)]
    as_of = TS(2024, 3, 9, 1)
    df = spark.createDataFrame(rows, ACTS)
    for offset, limit in ((0, 10), (1, 7), (90, 60), (250, 100), (5000, 10)):
        expected = set()
        for athlete in (1, 2):
            newest = sorted(((r[2], r[0]) for r in rows if r[1] == athlete and r[2] <= as_of), reverse=True)
            expected |= {(athlete, rank, aid) for rank, (_, aid) in enumerate(newest, 1) if offset < rank <= offset + limit}
        assert {(r.athlete_id, r["rank"], r.activity_id) for r in recent_activities(df, as_of, offset, limit).collect()} == expected


def test_standings_share_places_and_count_sessions_once(spark):
    day = lambda d: TS(2024, 1, d, 7)
    rows = [
        _act(1, 1, day(1), distance=2000.9), _act(2, 1, day(2), distance=3000.9),
        _act(3, 2, day(1), "x", "Running", 5000.0),
        _act(4, 3, day(1), distance=4999.0), _act(5, 3, day(1), distance=4999.0),
        _act(6, 4, day(1), "x", "trail_running", 900.0),
        _act(7, 5, day(1), distance=0.9), _act(8, 5, day(2), distance=float("nan")), _act(9, 5, day(3), distance=float("inf")), _act(10, 5, day(4), distance=-5.0), _act(11, 5, day(5)),
        _act(12, 6, day(1), "x", "juggling", 9999.0), _act(13, 6, TS(2024, 2, 1), distance=10.0), _act(14, 6, TS(2024, 2, 9), distance=10.0),
    ]
    types = spark.createDataFrame([(1, "running", None), (2, "trail_running", 1)], TYPES)
    found = challenge_standings(spark.createDataFrame(rows, ACTS), types, TS(2024, 2, 5)).collect()
    january, february = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    assert sorted(map(tuple, found)) == [
        (january, "running", 1, 5000, 2, 1, 4), (january, "running", 2, 5000, 1, 1, 4), (january, "running", 3, 4999, 1, 3, 4),
        (january, "running", 4, 900, 1, 4, 4), (february, "running", 6, 10, 1, 1, 1),
    ]
