"""Queries without a fixed output, checked against brute-force computations on the odd tables."""

from __future__ import annotations

import json

from vitals import jobs
from vitals.operators.bundles import split_daily_bundles
from vitals.operators.kpis import population_kpi_quantiles
from vitals.sources.tables import read_table


def test_quartiles_fall_within_the_rank_bound(spark, data_root):
    kpis = jobs.run_health_kpis(spark, f"{data_root}/odd")
    values: dict[str, list[float]] = {}
    for r in kpis.where("current_avg IS NOT NULL").collect():
        values.setdefault(r["metric"], []).append(r["current_avg"])
    got = {r["metric"]: r for r in population_kpi_quantiles(kpis).collect()}
    assert set(got) == set(values)
    for metric, vals in values.items():
        ordered = sorted(vals)
        n = len(ordered)
        assert got[metric]["athletes"] == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            ranks = [i + 1 for i, v in enumerate(ordered) if v == got[metric][col]]
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks), (metric, col)


def test_split_bundles_keep_each_value(spark, data_root):
    raw = read_table(spark, f"{data_root}/odd", "daily_bundles")
    originals = {}
    for r in raw.collect():
        try:
            body = json.loads(r["bundle"])
        except ValueError:
            continue
        if isinstance(body, dict):
            originals[r["bundle_id"]] = body
    split = split_daily_bundles(raw).collect()
    expected = {
        (bid, key)
        for bid, body in originals.items()
        for key in body
        if key.startswith(("body_comp_", "fitness_age_")) and len(key.rsplit("_", 1)[1]) == 10
    }
    got = {(r["bundle_id"], f"{r['kind']}_{r['date'].isoformat()}") for r in split}
    assert got == expected
    for r in split:
        assert json.loads(r["payload"]) == originals[r["bundle_id"]][f"{r['kind']}_{r['date'].isoformat()}"]
