"""Approximate and model-based queries against exact answers computed here."""

import math
from collections import Counter, defaultdict

import numpy as np

from deedstar import jobs
from deedstar.functions.numbers import try_parse_number


def _market(spark, folder):
    return [(r.borough_name, r.neighborhood_name, r.year_num, r.month_num, r.property_id, float(r.sale_price))
            for r in jobs.corrected_star(spark, folder).market_sales().collect()]


def _rank_ok(value, prices, q, slack):
    prices = sorted(prices)
    n = len(prices)
    ranks = [i + 1 for i, p in enumerate(prices) if p == value]
    return any(abs(r - q * n) <= max(slack * n, 1) for r in ranks)


def test_approx_distinct_properties(spark, medium):
    exact = defaultdict(set)
    for b, nb, y, m, pid, p in _market(spark, medium):
        exact[(y, m)].add(pid)
    got = {(r.year_num, r.month_num): r.est_parcels for r in jobs.approx_distinct_properties(spark, medium).collect()}
    assert set(got) == set(exact)
    for k, parcels in exact.items():
        assert abs(got[k] - len(parcels)) <= 0.05 * len(parcels)


def test_approx_quantiles_and_medians(spark, medium):
    rows = _market(spark, medium)
    by_borough, by_hood = defaultdict(list), defaultdict(list)
    for b, nb, y, m, pid, p in rows:
        by_borough[b].append(p)
        by_hood[(b, nb)].append(p)
    for r in jobs.approx_price_quantiles(spark, medium).collect():
        prices = by_borough[r.borough_name]
        assert r.sales == len(prices)
        for q, v in zip([0.1, 0.25, 0.5, 0.75, 0.9], [r.p10, r.p25, r.p50, r.p75, r.p90]):
            assert _rank_ok(v, prices, q, 0.01)
    for r in jobs.approx_neighborhood_median(spark, medium).collect():
        assert _rank_ok(r.approx_median, by_hood[(r.borough_name, r.neighborhood_name)], 0.5, 0.01)


def test_heavy_hitters_on_raw_rows(spark, medium):
    from pyspark.sql import functions as F

    raw = jobs._raw(spark, medium)
    parts = [F.round(try_parse_number(F.col(c)), 0).try_cast("int") for c in ("borough", "block", "lot")]
    keys = Counter(tuple(r) for r in raw.select(*parts).collect())
    n = sum(keys.values())
    got = {(r.borough_code, r.block_number, r.lot_number): r.estimated_rows for r in jobs.sales_heavy_hitters(spark, medium).collect()}
    for k, c in keys.items():
        if None in k:
            continue
        if c >= 0.01 * n:
            assert k in got and abs(got[k] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert k not in got


def test_repeat_sales_index_solves_least_squares(spark, medium):
    from deedstar.operators.repeat_sales import repeat_sale_pairs

    pairs = repeat_sale_pairs(jobs.corrected_star(spark, medium).staged).collect()
    got = {(r.borough_name, r.year_num * 4 + r.quarter_num - 1): (r["index"], r["pairs"]) for r in jobs.repeat_sales_index(spark, medium).collect()}
    for borough in {p.borough_name for p in pairs}:
        mine = [p for p in pairs if p.borough_name == borough]
        quarters = sorted({q for p in mine for q in (p.q1, p.q2)})
        kept = sorted(q for (b, q) in got if b == borough)
        base = kept[0]
        free = [q for q in kept if q != base]
        pos = {q: i for i, q in enumerate(free)}
        x = np.zeros((len(mine), len(free)))
        y = np.zeros(len(mine))
        for i, p in enumerate(mine):
            if p.q2 in pos:
                x[i, pos[p.q2]] += 1
            if p.q1 in pos:
                x[i, pos[p.q1]] -= 1
            y[i] = p.y
        usable = [i for i, p in enumerate(mine) if p.q1 in kept and p.q2 in kept]
        b = np.linalg.lstsq(x[usable], y[usable], rcond=None)[0]
        assert math.isclose(got[(borough, base)][0], 100.0)
        for q in free:
            assert math.isclose(got[(borough, q)][0], 100.0 * math.exp(b[pos[q]]), rel_tol=1e-6)
        touching = Counter(q for p in mine for q in (p.q1, p.q2))
        assert all(got[(borough, q)][1] == touching[q] for q in kept)
        assert set(kept) <= set(quarters)


def test_price_model_beats_the_mean(spark, small):
    metrics = {r.metric: r.value for r in jobs.price_model(spark, small).collect()}
    assert metrics["test_rows"] > 0 and metrics["rmse_log_price"] < metrics["baseline_rmse_log_price"]
