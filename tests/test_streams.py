"""Streams equal their batch results for any batch sizes, stops, restarts and replays."""

from __future__ import annotations

import datetime as dt
import json
import re

from vitals.operators.blood_pressure import flatten_blood_pressure
from vitals.operators.bundles import fitness_age_daily, normalize_weigh_ins, split_daily_bundles
from vitals.operators.goals import week_progress
from vitals.streaming import upserts, uploads
from vitals.streaming.state import run_available
from vitals.streaming.uploads import UploadIngest

TS = dt.datetime
ACTS = (
    "activity_id bigint, athlete_id bigint, start_time timestamp_ntz, activity_name string, activity_type string, "
    "duration_min double, vigorous_minutes bigint, moderate_minutes bigint, duration_s double, distance_m double, "
    "calories double, average_hr double, device_id bigint"
)
UPLOADS = "upload_id bigint, received_at timestamp, file_name string, payload string"


# Uploads, bundles and readings below are made up for the test.


def _upload(i, day, aid, owner, start, name="Up"):
    body = {"activityId": aid, "ownerId": owner, "startTimeLocal": start, "activityName": name,
            "activityType": {"typeKey": "running"}, "duration": 600.0, "vigorousIntensityMinutes": 7}
    return (i, TS(2024, 3, day), f"{i}.json", json.dumps(body))


def _landing(spark, rows, schema, folder, groups):
    """Write rows as arrival files, one file per group of rows, in arrival order."""
    df = spark.createDataFrame(rows, schema)
    for n, ids in enumerate(groups):
        df.where(df[df.columns[0]].isin(ids)).coalesce(1).write.mode("overwrite").parquet(f"{folder}/arrival={n:03d}")


def _flat_files(spark, folder, out):
    """Copy the arrival files into one flat folder, the layout a file stream watches."""
    import glob
    import os
    import shutil

    os.makedirs(out, exist_ok=True)
    for path in sorted(glob.glob(f"{folder}/arrival=*/part-*.parquet")):
        shutil.copy(path, f"{out}/{path.split('/')[-2]}.parquet")


class ReplayedIngest(UploadIngest):
    """An intake that keeps the rows of its last batch, to process them again."""

    def process(self, spark, base, batch, batch_id, publish_as_of=None):
        self.last = batch.collect(), batch_id, publish_as_of
        super().process(spark, base, batch, batch_id, publish_as_of)

    def replay(self, spark, base):
        rows, batch_id, publish_as_of = self.last
        self.process(spark, base, spark.createDataFrame(rows, UPLOADS), batch_id, publish_as_of)


def test_upload_stream_equals_batch_across_restarts(spark, scratch):
    base = spark.createDataFrame([(1, 10, TS(2024, 1, 1, 7), "Run", "running", 30.0, 5, 5, 1800.0, None, None, None, None)], ACTS)
    rows = [
        _upload(1, 1, 1, 10, "2024-01-01 07:00:00"),
        _upload(2, 2, 60, 10, "2024-03-01 07:00:00"),
        _upload(3, 3, "bad", 10, "2024-03-01 07:00:00"),
        _upload(4, 4, 61, 10, "2024-03-01 07:00:00"),
        _upload(5, 5, 70, 20, "2024-03-02 07:00:00"),
        _upload(6, 6, 70, 20, "2024-03-02 07:00:00", name="again"),
        (7, TS(2024, 3, 7), "7.json", "{truncated"),
        _upload(8, 8, 80, 20, "2024-03-09T07:00:00"),
    ]
    _landing(spark, rows, UPLOADS, f"{scratch}/groups", [[1, 2], [3], [4, 5], [6, 7], [8]])
    _flat_files(spark, f"{scratch}/groups", f"{scratch}/all")

    once = UploadIngest(f"{scratch}/once")
    run_available(once.start(spark, f"{scratch}/all", base))
    expected = sorted(map(tuple, once.result(spark, base).collect()), key=str)

    import os
    import shutil

    os.makedirs(f"{scratch}/partial")
    files = sorted(os.listdir(f"{scratch}/all"))
    for name in files[:2]:
        shutil.copy(f"{scratch}/all/{name}", f"{scratch}/partial/{name}")
    piecewise = ReplayedIngest(f"{scratch}/piecewise")
    run_available(piecewise.start(spark, f"{scratch}/partial", base, max_files_per_trigger=1))
    for name in files[2:]:
        shutil.copy(f"{scratch}/all/{name}", f"{scratch}/partial/{name}")
    run_available(piecewise.start(spark, f"{scratch}/partial", base, max_files_per_trigger=1))
    got = sorted(map(tuple, piecewise.result(spark, base).collect()), key=str)
    assert got == expected
    added = {r[0] for r in got if r[-1]}
    assert added == {60, 70, 80}

    piecewise.replay(spark, base)
    assert sorted(map(tuple, piecewise.result(spark, base).collect()), key=str) == expected

    quarantined = spark.read.parquet(f"{scratch}/piecewise/quarantine").collect()
    assert sorted(r["upload_id"] for r in quarantined) == [3, 7]


def test_refresh_stream_republishes_week_progress(spark, scratch):
    base = spark.createDataFrame([(1, 10, TS(2024, 3, 4, 7), "Run", "running", 30.0, 5, 5, 1800.0, None, None, None, None)], ACTS)
    rows = [_upload(1, 1, 60, 10, "2024-03-05 07:00:00"), _upload(2, 2, 61, 20, "2024-03-06 07:00:00")]
    _landing(spark, rows, UPLOADS, f"{scratch}/g", [[1], [2]])
    _flat_files(spark, f"{scratch}/g", f"{scratch}/all")
    as_of = TS(2024, 3, 6, 12)
    ingest = ReplayedIngest(f"{scratch}/rs")
    run_available(ingest.start(spark, f"{scratch}/all", base, max_files_per_trigger=1, publish_as_of=as_of))
    got = week_progress(ingest.result(spark, base).drop("added"), as_of).where("goal_name = 'Cardio'")
    assert sorted((r["athlete_id"], r["progress"]) for r in got.collect()) == [(10, 12.0), (20, 7.0)]
    documents = lambda: {r.athlete_id: (r.updated_at, r.data) for r in ingest.published(spark, "week_progress").collect()}
    before = documents()
    # Each athlete's document is as old as the last batch that changed it.
    assert {a: at for a, (at, _) in before.items()} == {10: TS(2024, 3, 1), 20: TS(2024, 3, 2)}
    assert {a: next(g.progress for g in data if g.goal_name == "Cardio") for a, (_, data) in before.items()} == {10: 12.0, 20: 7.0}
    assert ingest.published(spark, "week_history").count() == 2
    ingest.replay(spark, base)
    assert documents() == before


def test_sessions_that_trade_ids_equal_one_batch(spark, scratch):
    base = spark.createDataFrame([(1, 10, TS(2024, 1, 1, 7), "Run", "running", 30.0, 5, 5, 1800.0, None, None, None, None)], ACTS)
    a, b, c = (f"2024-03-0{d} 07:00:00" for d in (1, 2, 3))
    # The last upload arrived first: it takes session a from id 60, which then is free for session b.
    rows = [_upload(5, 5, 60, 10, a), _upload(6, 6, 60, 10, b), _upload(7, 7, 61, 10, c), _upload(1, 1, 61, 10, a)]
    found = []
    for name, batches in (("one", [rows]), ("each", [[r] for r in rows]), ("back", [[r] for r in rows[::-1]])):
        ingest = UploadIngest(f"{scratch}/{name}")
        for i, batch in enumerate(batches):
            ingest.process(spark, base, spark.createDataFrame(batch, UPLOADS), i)
        found.append(sorted((r.activity_id, r.start_time) for r in ingest.result(spark, base).collect()))
    assert found[0] == found[1] == found[2] == [(1, TS(2024, 1, 1, 7)), (60, TS(2024, 3, 2, 7)), (61, TS(2024, 3, 1, 7))]


BUNDLES = "bundle_id bigint, athlete_id bigint, received_at timestamp, bundle string"


def test_bundle_upserts_equal_batch(spark, scratch):
    def fa(age):
        return {"chronologicalAge": 40.0, "fitnessAge": age}

    def body(pk, grams):
        return {"dateWeightList": [{"samplePk": pk, "weight": grams, "timestampGMT": 1704096000000}]}

    rows = [
        (1, 1, TS(2024, 1, 5), json.dumps({"fitness_age_2024-01-01": fa(38.0), "body_comp_2024-01-01": body("a", 70000.0)})),
        (2, 1, TS(2024, 1, 7), json.dumps({"fitness_age_2024-01-01": fa(39.0), "body_comp_2024-01-01": body("a", 71000.0)})),
        (3, 1, TS(2024, 1, 6), json.dumps({"fitness_age_2024-01-01": fa(37.0), "fitness_age_2024-01-02": fa(36.0)})),
        (4, 2, TS(2024, 1, 8), '{"fitness_age_2024-01-03": {"chronologicalAge":'),
    ]
    _landing(spark, rows, BUNDLES, f"{scratch}/g", [[1], [2], [3, 4]])
    _flat_files(spark, f"{scratch}/g", f"{scratch}/all")
    df = spark.createDataFrame(rows, BUNDLES)
    entries = split_daily_bundles(df)
    for spec, batch in ((upserts.FITNESS_AGE, fitness_age_daily(entries)), (upserts.WEIGH_INS, normalize_weigh_ins(entries))):
        stream = upserts.UpsertStream(spec, f"{scratch}/{spec.name}")
        run_available(stream.start(spark, f"{scratch}/all", upserts.BUNDLE_SCHEMA, max_files_per_trigger=1))
        assert sorted(map(tuple, stream.result(spark).collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)
    fit = {r["date"].day: r["fitness_age"] for r in fitness_age_daily(entries).collect()}
    assert fit == {1: 39.0, 2: 36.0}
    assert spark.read.parquet(f"{scratch}/fitness_age/set_aside").count() == 1


def test_blood_pressure_upsert_equals_batch(spark, scratch):
    schema = (
        "fetch_id bigint, athlete_id bigint, fetched_at timestamp, measurementSummaries array<struct<startDate date, "
        "measurements array<struct<version bigint, systolic int, diastolic int, pulse int, "
        "measurementTimestampLocal string, notes string>>>>"
    )
    d = dt.date(2024, 3, 1)
    rows = [
        (1, 1, TS(2024, 3, 3), [(d, [(5, 120, 80, 60, "2024-03-01T07:00:00.0", "a")])]),
        (2, 1, TS(2024, 3, 2), [(d, [(5, 110, 70, 60, "2024-03-01T07:00:00.0", "b"), (6, 130, 85, None, None, None)])]),
    ]
    _landing(spark, rows, schema, f"{scratch}/g", [[1], [2]])
    _flat_files(spark, f"{scratch}/g", f"{scratch}/all")
    stream = upserts.UpsertStream(upserts.BLOOD_PRESSURE, f"{scratch}/bp")
    run_available(stream.start(spark, f"{scratch}/all", spark.createDataFrame([], schema).schema, max_files_per_trigger=1))
    batch = flatten_blood_pressure(spark.createDataFrame(rows, schema))
    assert sorted(map(tuple, stream.result(spark).collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)
    assert {r["entry_id"]: r["systolic"] for r in batch.collect()} == {5: 120, 6: 130}


def test_delta_state_compacts_without_changing_the_result(spark, scratch):
    from vitals.streaming.state import DeltaState

    rows = [(k % 3, i, f"v{i}") for i, k in enumerate(range(12))]
    schema = "k bigint, t bigint, v string"
    state = DeltaState(f"{scratch}/state", ["k"], ["t"], latest=True, compact_every=2)
    for b in range(6):
        state.add(spark, spark.createDataFrame(rows[2 * b: 2 * b + 2], schema), b)
    state.add(spark, spark.createDataFrame(rows[10:12], schema), 5)
    got = sorted(map(tuple, state.read(spark).collect()))
    assert got == [(0, 9, "v9"), (1, 10, "v10"), (2, 11, "v11")]
    import os

    assert sorted(n for n in os.listdir(f"{scratch}/state/base") if n.startswith("v=")) == ["v=1", "v=3", "v=5"]


def test_many_sessions_are_judged_without_sorting_the_activities(spark, scratch, monkeypatch, capsys):
    base = spark.createDataFrame([(1, 10, TS(2024, 1, 1, 7)), (2, 10, TS(2024, 1, 2, 7))], "activity_id long, athlete_id long, start_time timestamp_ntz")
    base.write.parquet(f"{scratch}/base")
    base = spark.read.parquet(f"{scratch}/base")
    rows = [(1, 20, TS(2024, 3, 1), 1), (5, 10, TS(2024, 1, 2, 7), 2), (6, 20, TS(2024, 3, 2), 4), (6, 20, TS(2024, 3, 3), 3), (7, 20, TS(2024, 3, 4), 5)]
    sessions = spark.createDataFrame([(*r, TS(2024, 4, 1)) for r in rows], "activity_id long, athlete_id long, start_time timestamp_ntz, upload_id long, received_at timestamp")
    accepted = lambda: {r["upload_id"] for r in uploads.judged_rows(base, sessions).where("accepted").collect()}
    assert accepted() == {3, 5}
    monkeypatch.setattr(uploads, "FEW_SESSIONS", 0)
    assert accepted() == {3, 5}
    uploads.judged_rows(base, sessions).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan parquet") == plan.count("ShuffledHashJoin") == 2


def test_more_sessions_are_judged_in_more_tasks(spark, scratch, monkeypatch, capsys):
    monkeypatch.setattr(uploads, "FEW_SESSIONS", 10)
    spark.range(300).selectExpr("id AS activity_id", "id % 7 AS athlete_id", "timestamp_ntz '2024-01-01 00:00:00' AS start_time").write.parquet(f"{scratch}/base")
    sessions = spark.range(200, 500).selectExpr("id AS activity_id", "id AS athlete_id", "timestampadd(HOUR, id, timestamp_ntz '2024-02-01 00:00:00') AS start_time", "id AS upload_id", "timestamp '2024-04-01 00:00:00' AS received_at")
    judged = uploads.judged_rows(spark.read.parquet(f"{scratch}/base"), sessions)
    assert judged.where("accepted").count() == 200
    judged.explain()
    found = {int(n) for n in re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", capsys.readouterr().out)}
    assert found == {31}


def test_refresh_after_many_uploads_equals_the_batch(spark, scratch, monkeypatch):
    monkeypatch.setattr(uploads, "FEW_SESSIONS", 0)
    base = spark.createDataFrame([(1, 10, TS(2024, 3, 4, 7), "Run", "running", 30.0, 5, 5, 1800.0, None, None, None, None)], ACTS)
    rows = [_upload(1, 1, 1, 10, "2024-03-04 07:00:00"), _upload(2, 2, 60, 10, "2024-03-05 07:00:00"), _upload(3, 3, 61, 10, "2024-03-05 07:00:00"), _upload(4, 4, 70, 20, "2024-03-06 07:00:00")]
    ingest = UploadIngest(f"{scratch}/many")
    as_of = TS(2024, 3, 8, 12)
    ingest.process(spark, base, spark.createDataFrame(rows, UPLOADS), 0, as_of)
    table = ingest.result(spark, base)
    assert {(r["activity_id"], r["added"]) for r in table.collect()} == {(1, False), (60, True), (70, True)}
    assert {r["athlete_id"] for r in ingest.published(spark, "week_progress").collect()} == {10, 20}
