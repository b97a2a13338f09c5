"""Accuracy bounds of the sketches, held-out quality of the forecast, k-means convergence."""

import math

import numpy as np
import pytest

from fiscalis.operators import models
from fiscalis.plans import analytics
from fiscalis.plans.national import national_main

from oracle import duck


@pytest.fixture(scope="module", params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_entity_count_estimate_within_bounds(spark, tables):
    con = duck(tables)
    exact = {(r[0], r[1]): r[2] for r in con.execute(
        "SELECT department_code, fiscal_year, count(DISTINCT entity_code) FROM budget_ledger "
        "WHERE fiscal_year IS NOT NULL AND budget_type = 'Budget principal' GROUP BY ALL"
    ).fetchall()}
    got = {(r.department_code, r.fiscal_year): r.entity_count_estimate
           for r in analytics.approx_entity_count(spark, tables).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n < 100:
            assert got[k] == n, k
        else:
            assert abs(got[k] - n) <= 0.05 * n, k


def test_quantiles_within_rank_tolerance(spark, tables):
    con = duck(tables)
    values = {}
    for d, y, v in con.execute(
            "SELECT department_code, fiscal_year, per_capita FROM "
            "(SELECT DISTINCT ON (row_id) * FROM budget_ledger) WHERE fiscal_year IS NOT NULL "
            "AND budget_type = 'Budget principal' AND measure = 'Epargne brute' "
            "AND per_capita IS NOT NULL").fetchall():
        values.setdefault((d, y), []).append(v)
    got = analytics.approx_savings_quantiles(spark, tables).collect()
    assert {(r.department_code, r.fiscal_year) for r in got} == set(values)
    for r in got:
        xs = sorted(values[(r.department_code, r.fiscal_year)])
        n = len(xs)
        assert r.n == n
        tol = math.ceil(0.01 * n)
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks, (r, q)
            assert min(abs(k - target) for k in ranks) <= tol, (r, q)


def test_frequent_labels_law(spark, tables):
    con = duck(tables)
    counts = dict(con.execute(
        "SELECT budget_label, count(*) FROM (SELECT DISTINCT ON (row_id) * FROM budget_ledger) "
        "WHERE budget_type = 'Budget annexe' AND budget_label IS NOT NULL GROUP BY 1").fetchall())
    n = sum(counts.values())
    got = {r.budget_label: r.estimated_rows
           for r in analytics.approx_frequent_labels(spark, tables).collect()}
    for label, c in counts.items():
        if c >= 0.01 * n:
            assert label in got
        if c < 0.005 * n:
            assert label not in got
    for label, est in got.items():
        assert abs(est - counts[label]) <= 0.005 * n


def test_forecast_beats_or_matches_the_mean(spark, sf001):
    pred = analytics.savings_forecast(spark, sf001)
    con = duck(sf001)
    rows = con.execute("""
        SELECT entity_code, fiscal_year, avg(per_capita) AS v
        FROM (SELECT DISTINCT ON (row_id) * FROM budget_ledger)
        WHERE budget_type = 'Budget principal' AND measure = 'Epargne brute'
          AND entity_code IS NOT NULL AND fiscal_year IS NOT NULL
        GROUP BY ALL HAVING avg(per_capita) IS NOT NULL""").fetchall()
    series = {}
    for e, y, v in rows:
        series.setdefault(e, {})[y] = v
    eligible = {e for e, s in series.items() if sum(1 for y in s if y <= 2022) >= 3}
    p = {r.entity_code: r.predicted_2023 for r in pred.collect()}
    assert set(p) == eligible
    scored = [e for e in eligible if 2023 in series[e]]
    mae = np.mean([abs(p[e] - series[e][2023]) for e in scored])
    base = np.mean([abs(np.mean([v for y, v in series[e].items() if y <= 2022])
                        - series[e][2023]) for e in scored])
    assert mae <= base * 1.05


def test_clusters_are_converged(spark, sf001):
    profiles = models.entity_profiles(national_main(spark, sf001))
    out = models.peer_clusters(profiles, k=4).toPandas()
    assert out["entity_code"].is_unique
    assert out["converged"].all()
    assert set(out["cluster"]) <= set(range(4))
    assert out.groupby("cluster").size().to_dict() == \
        out.groupby("cluster")["cluster_size"].first().to_dict()
    x = out[list(models.PROFILE)].to_numpy()
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    centres = np.stack([z[out["cluster"] == c].mean(axis=0) for c in sorted(set(out["cluster"]))])
    labels = np.array(sorted(set(out["cluster"])))
    nearest = labels[np.argmin(((z[:, None, :] - centres[None]) ** 2).sum(-1), axis=1)]
    assert (nearest == out["cluster"].to_numpy()).mean() > 0.98
