"""Weekly training load on hand-made weeks."""

from __future__ import annotations

import datetime as dt

from vitals.operators.training_load import weekly_training_load


def test_load_against_the_four_weeks_before(spark):
    rows = spark.sql("""SELECT CAST(a AS bigint) athlete_id, CAST(s AS timestamp_ntz) start_time, CAST(m AS bigint) moderate_minutes, CAST(v AS bigint) vigorous_minutes FROM VALUES
        (1, '2024-11-11 00:00:00', 10, 10), (1, '2024-11-17 23:59:59', NULL, 20), (1, '2024-11-25 08:00:00', 40, NULL),
        (1, '2024-12-09 08:00:00', 41, 0), (1, '2024-12-18 12:00:00', 5, 0), (1, '2024-12-18 12:00:01', 500, 0), (2, '2024-12-18 09:00:00', NULL, NULL) AS t(a, s, m, v)""")
    found = weekly_training_load(rows, "2024-12-18 12:00:00", threshold=2.0).orderBy("athlete_id", "week_start")
    assert found.columns == ["athlete_id", "week_start", "load", "baseline", "load_ratio", "overload"]
    day = dt.date(2024, 11, 11)
    assert [tuple(r) for r in found.collect()] == [
        (1, day, 40, None, None, None),
        (1, day + dt.timedelta(7), 0, None, None, None),
        (1, day + dt.timedelta(14), 40, None, None, None),
        (1, day + dt.timedelta(21), 0, None, None, None),
        (1, day + dt.timedelta(28), 41, 20.0, 2.05, True),
        (1, day + dt.timedelta(35), 5, 20.25, 5 / 20.25, False),
        (2, dt.date(2024, 12, 16), 0, None, None, None),
    ]
