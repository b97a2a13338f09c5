"""Properties over generated ledgers: partitioning, scopes, shares and rates."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fiscalis import config
from fiscalis.operators import benchmarks as bm
from fiscalis.operators import selection as sel

MEASURES = [config.SAVINGS, config.REVENUE, config.FINANCING, "Autre agrégat", "Epargne brute "]
TYPES = [config.MAIN_BUDGET, config.ANNEX_BUDGET, "budget annexe"]
LABELS = [None, "EAU POTABLE", "Assainissement", "SPANC", "POMPES FUNEBRES", "BATEAUX", "X"]

row = st.tuples(
    st.sampled_from(["974", "971", " 974", None]),
    st.sampled_from([2021, 2022, 2023, None]),
    st.sampled_from(["E1", "E2", "E3", "E4"]),
    st.sampled_from(TYPES),
    st.sampled_from(MEASURES),
    st.sampled_from(LABELS),
    st.one_of(st.none(), st.integers(-2000, 3000).map(lambda x: x / 4)),
    st.one_of(st.none(), st.integers(100, 5000).map(float)),
)

SCHEMA = ("department_code string, fiscal_year int, entity_code string, budget_type string, "
          "measure string, budget_label string, per_capita double, population double, "
          "row_id long, budget_id string, entity_name string, amount double")

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, rows):
    # Generated ledger rows, made up for the test; copies share a row_id.
    data = []
    for i, (d, y, e, t, m, lab, pc, pop) in enumerate(rows):
        amount = None if pc is None or pop is None else pc * pop
        data.append((d, y, e, t, m, lab, pc, pop, i, f"{e}-{t[:3]}", e, amount))
    data += data[: len(data) // 5]
    return spark.createDataFrame(data, SCHEMA)


def _collect(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _close(a, b):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if not math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-9):
                    return False
            elif u != v:
                return False
    return True


@SETTINGS
@given(rows=st.lists(row, min_size=1, max_size=40))
def test_scope_columns_equal_one_run_per_scope(spark, rows):
    main = sel.main_budgets(sel.deduplicate(_frame(spark, rows)))
    together = {(r.department_code, r.fiscal_year): r
                for r in bm.local_profile(main, ["department_code", "fiscal_year"]).collect()}
    keys = {(r.department_code, r.fiscal_year)
            for r in main.select("department_code", "fiscal_year").distinct().collect()}
    for d, y in keys:
        part = main.where(F.col("department_code").eqNullSafe(F.lit(d))
                          & F.col("fiscal_year").eqNullSafe(F.lit(y)))
        alone = bm.local_profile(part).collect()
        if not alone:
            assert (d, y) not in together
            continue
        (one,) = alone
        other = together[(d, y)]
        for c in ("savings_per_head", "revenue_per_head", "savings_rate", "spending_ratio"):
            u, v = one[c], other[c]
            assert (u is None and v is None) or math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-9)


@SETTINGS
@given(rows=st.lists(row, min_size=1, max_size=40))
def test_rates_sum_to_100_when_revenue_positive(spark, rows):
    main = sel.main_budgets(sel.deduplicate(_frame(spark, rows)))
    for r in bm.local_profile(main, ["fiscal_year"]).collect():
        if r.revenue_per_head is not None and r.revenue_per_head > 0 \
                and r.savings_per_head is not None:
            assert math.isclose(r.savings_rate + r.spending_ratio, 100.0, rel_tol=1e-9)
