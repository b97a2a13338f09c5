"""Column functions: number text, parsing, flags, bands, services, gap verdicts."""

import pytest
from pyspark.sql import functions as F

from fiscalis.functions import columns as C
from fiscalis.operators import benchmarks as bm


def _one(spark, values, fn, type_="double"):
    df = spark.createDataFrame([(v,) for v in values], f"x {type_}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_compact_number(spark):
    got = _one(spark, [999.0, 1000.0, 999960.0, 2.5e9, None, -1500.0, 1e6], C.compact_number)
    assert got == ["999.0", "1.0K", "1,000.0K", "2.5Md", "-", "-1.5K", "1.0M"]
    cur = _one(spark, [-1500.0, None], lambda c: C.compact_number(c, currency=True))
    assert cur == ["€-1.5K", "-"]


def test_grouped_integer_rounds_half_to_even(spark):
    assert _one(spark, [300.5, 2.5, 3.5, -1234.4, 1234567.0], C.grouped_integer) == \
        ["300", "2", "4", "-1,234", "1,234,567"]


def test_parse_number(spark):
    got = _one(spark, [" 12 ", "1.234e+03", "1,5", "1 000", "12d", "NaN", "inf", "", None,
                       "-.5", "1e999", "\t7 "], C.parse_number, "string")
    assert got == [12.0, 1234.0, None, None, None, None, None, None, None, -0.5, None, 7.0]
    assert _one(spark, ["2023", "2023.0", "2023.5", " 2020 "], C.parse_integer, "string") == \
        [2023, 2023, None, 2020]


def test_normalize_flag(spark):
    assert _one(spark, [" oui ", "\tNon", "", None, "non ", "O U I"], C.normalize_flag,
                "string") == ["OUI", "NON", None, None, "NON", "OUI"]


def test_bands_at_boundaries(spark):
    vals = [-0.01, 0.0, 99.99, 100.0, 299.99, 300.0, None]
    assert _one(spark, vals, C.band) == ["red", "orange", "orange", "lightgreen", "lightgreen",
                                        "green", None]


def test_service_rules_order(spark):
    labels = ["RÉSEAU DE CHALEUR", "BATEAUX", "SPANC ASSAINISSEMENT", "Pompe funèbre",
              "spanc", None, "LOTISSEMENT"]
    assert _one(spark, labels, C.service_of, "string") == [
        "Eau", "Eau", "Assainissement", "Pompes funèbres", "SPANC", "Autres", "Autres"]


@pytest.mark.parametrize("s,r,verdicts", [
    (150.5, 1350.0, {"savings": "neutral"}),
    (150.51, 1350.0, {"savings": "favourable"}),
])
def test_gap_verdict_euro_bounds(spark, s, r, verdicts):
    prof = bm.with_rates(spark.createDataFrame([(s, r)], "savings_per_head double, "
                                               "revenue_per_head double"))
    got = {x.indicator: x.verdict for x in bm.benchmark_gaps(prof).collect()}
    for k, v in verdicts.items():
        assert got[k] == v


def test_gap_verdict_rate_bounds(spark):
    prof = spark.createDataFrame(
        [(150.0, 1350.0, 1200.0, 11.149, 88.8)],
        "savings_per_head double, revenue_per_head double, spending_per_head double, "
        "savings_rate double, spending_ratio double")
    got = {x.indicator: x.verdict for x in bm.benchmark_gaps(prof).collect()}
    assert got["savings_rate"] == "neutral"
    assert got["spending_ratio"] == "favourable"


def test_savings_above_revenue_keeps_negative_spending(spark):
    # A made-up pair for the test.
    df = spark.createDataFrame([(1, "E", "E", 500.0, 400.0)],
                               "row_id long, entity_code string, entity_name string, "
                               "per_capita double, revenue_per_head double")
    (row,) = bm.entity_benchmarks(df).collect()
    assert row.spending_per_head == -100.0 and row.category == "Supérieur"


def test_flags_lose_every_kind_of_white_space_without_a_pattern(spark):
    chars = [chr(c) for c in range(1, 0x3100)]
    df = spark.createDataFrame([(f"o{c}ui",) for c in chars], "flag string")
    squeezed = F.upper(F.regexp_replace("flag", r"(?U)\s+", ""))
    assert df.where(~C.normalize_flag("flag").eqNullSafe(squeezed)).count() == 0
    plan = df.select(C.normalize_flag("flag"))._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp" not in plan  # a pattern search for each flag of each row takes several times as long
