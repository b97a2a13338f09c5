"""Known answers on the invented 30-row ledger: boundaries, nulls, ties and scopes."""

import pytest
from pyspark.sql import functions as F

from fiscalis.operators import benchmarks as bm, geography as geo
from fiscalis.operators import selection as sel

import golden


@pytest.fixture(scope="module")
def ledger(spark):
    return golden.ledger(spark)


@pytest.fixture(scope="module")
def sel2023(ledger):
    return sel.selection(ledger)


@pytest.fixture(scope="module")
def main2023(sel2023):
    return sel.main_budgets(sel2023)


def approx(x):
    return pytest.approx(x, rel=1e-9, abs=1e-9)


def test_row_count(ledger):
    assert ledger.count() == 30


def test_latest_year_is_2023(sel2023):
    assert {r[0] for r in sel2023.select("fiscal_year").distinct().collect()} == {2023}


def test_savings_bands(main2023):
    rows = geo.savings_bands(main2023).collect()
    bands = {}
    for r in rows:
        bands.setdefault(r.band, set()).add(r.entity_name)
    assert bands == {"red": {"Rochemont", "Petite-Évière"}, "orange": {"Le Bourg"},
                     "lightgreen": {"Roche-Claire"}, "green": {"Roche-Noire", "Arval"}}
    labels = {r.band: r.band_label for r in rows}
    assert labels["green"] == "Excellente" and labels["red"] == "Déficit"


def test_geocode_default_only_for_accented_name(spark, main2023):
    pts = geo.map_points(main2023, golden.gazetteer(spark)).collect()
    missed = {r.entity_name for r in pts if not r.matched}
    assert missed == {"Petite-Évière"}
    row = [r for r in pts if r.entity_name == "Petite-Évière"][0]
    assert (row.lat, row.lon) == (-21.1151, 55.5364)
    assert row.implied_total == approx(-150 * 300)


def test_zone_summary(spark, main2023):
    rows = geo.zone_summary(main2023, golden.zones(spark)).collect()
    got = {r.zone: (r.row_count, r.population_sum, r.mean_per_head) for r in rows}
    assert got == {"Plaine": (2, 1200.0, 25.0), "Rivière": (2, 1300.0, 150.0),
                   "Hauteurs": (2, 200.0, 400.0)}


def test_local_profile_gaps_and_radar(main2023):
    (p,) = bm.local_profile(main2023).collect()
    assert (p.savings_per_head, p.revenue_per_head, p.spending_per_head) == (100.0, 1250.0, 1150.0)
    assert p.savings_rate == approx(8.0) and p.spending_ratio == approx(92.0)
    gaps = {r.indicator: r for r in bm.benchmark_gaps(bm.local_profile(main2023)).collect()}
    assert [round(gaps[k].gap, 6) for k in ("savings", "revenue", "spending", "savings_rate",
                                            "spending_ratio")] == [-50, -100, -50, -3.1, 3.1]
    assert {r.verdict for r in gaps.values()} == {"unfavourable"}
    radar = {(r.series, r.axis): r.score
             for r in bm.radar_scores(bm.local_profile(main2023)).collect()}
    assert radar[("local", "savings")] == approx(0.2)
    assert radar[("local", "revenue")] == approx(0.625)
    assert radar[("local", "spending")] == approx(0.575)
    assert radar[("local", "savings_rate")] == approx(0.4)
    assert radar[("local", "efficiency")] == approx(0.08)
    assert radar[("benchmark", "savings_rate")] == approx(0.555)
    assert radar[("benchmark", "efficiency")] == approx(0.111)


def test_entity_benchmarks_share_and_extremes(main2023):
    ent = bm.entity_benchmarks(bm.pair_savings_revenue(main2023))
    got = {r.entity_name: (r.spending_per_head, r.savings_rate, r.gap, r.category)
           for r in ent.collect()}
    assert got == {
        "Roche-Claire": (1350.0, 10.0, 0.0, "Inférieur"),
        "Rochemont": (1100.0, -10.0, -250.0, "Inférieur"),
        "Roche-Noire": (900.0, 25.0, 150.0, "Supérieur"),
        "Arval": (1600.0, 20.0, 250.0, "Supérieur"),
    }
    (share,) = bm.share_above_benchmark(ent).collect()
    assert (share.above_count, share.total, share.share_pct) == (2, 4, 50.0)
    bw = {r.rank_kind: (r.entity_name, r.gap) for r in bm.best_and_worst(ent).collect()}
    assert bw == {"best": ("Arval", 250.0), "worst": ("Rochemont", -250.0)}


def test_member_filters(ledger):
    with_groups = sel.selection(ledger, groups=["G1", "G2", "G3"])
    names = {r[0] for r in with_groups.select("entity_name").distinct().collect()}
    assert "Valbrun" not in names
    everyone = {r[0] for r in sel.selection(ledger).select("entity_name").distinct().collect()}
    assert "Valbrun" in everyone


def test_member_filter_from_dataframe(spark, ledger):
    # A made-up selection list.
    chosen = spark.createDataFrame([("Arval",), ("Le Bourg",)], "code string")
    rows = sel.selection(ledger, entities=chosen)
    assert {r[0] for r in rows.select("entity_code").distinct().collect()} == {"Arval", "Le Bourg"}


def test_accent_insensitive_lookup_is_opt_in(spark, main2023):
    pts = geo.map_points(main2023, golden.gazetteer(spark))
    assert pts.where("not matched").count() == 1
    rows = main2023.where(F.col("measure") == "Epargne brute")
    coded = geo.geocode(rows, golden.gazetteer(spark), collation="UNICODE_CI_AI")
    assert coded.where("not matched").count() == 0
    zoned = geo.assign_zones(rows, golden.zones(spark), collation="UNICODE_CI_AI")
    assert "Petite-Évière" in {r.entity_name for r in zoned.collect()}


def test_polarity_can_be_overridden(main2023):
    prof = bm.local_profile(main2023)
    got = {r.indicator: r.verdict
           for r in bm.benchmark_gaps(prof, polarity={"spending": -1}).collect()}
    assert got["spending"] == "favourable"


def test_first_revenue_row_null_drops_the_pair(spark):
    # Invented rows: entity A's first revenue row (lowest row_id) is null.
    rows = [(1, "A", "A", "Budget principal", "Epargne brute", 200.0),
            (2, "A", "A", "Budget principal", "Recettes totales hors emprunts", None),
            (3, "A", "A", "Budget principal", "Recettes totales hors emprunts", 900.0),
            (4, "B", "B", "Budget principal", "Epargne brute", 100.0),
            (5, "B", "B", "Budget principal", "Recettes totales hors emprunts", 800.0),
            (6, "C", "C", "Budget principal", "Epargne brute", 50.0)]
    df = spark.createDataFrame(rows, "row_id long, entity_code string, entity_name string, "
                                     "budget_type string, measure string, per_capita double")
    pairs = {r.entity_code: r.revenue_per_head for r in bm.pair_savings_revenue(df).collect()}
    assert pairs == {"A": None, "B": 800.0, "C": 0.0}
    kept = {r.entity_code for r in bm.entity_benchmarks(bm.pair_savings_revenue(df)).collect()}
    assert kept == {"B"}
