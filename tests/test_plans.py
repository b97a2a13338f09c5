"""Physical plans: pushdown, pruning, no Python in the hot path, size-checked broadcasts."""

from fiscalis.plans import department as dep
from fiscalis.plans import national as nat


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_department_filter_reaches_the_scan(spark, sf001):
    plan = _plan(dep.entity_benchmarks(spark, sf001))
    assert "PushedFilters" in plan and "department_code" in plan
    assert "EqualTo(department_code,974)" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    df = dep.local_profile(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "budget_label" not in text and "authority_siren" not in text


def test_no_python_udf_in_any_job(spark, sf001):
    jobs = [dep.entity_benchmarks, dep.overview_kpis, dep.savings_alerts, dep.map_points,
            dep.display_entity_table, dep.service_mix, nat.national_kpis,
            nat.national_top_financing, nat.entity_measure_matrix]
    for job in jobs:
        plan = _plan(job(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_small_gazetteer_is_broadcast(spark, sf001):
    plan = _plan(dep.map_points(spark, sf001))
    assert "Broadcast" in plan


def test_declared_clean_ledger_skips_the_dedup_shuffle(spark, sf001, scratch):
    from fiscalis.plans import upkeep
    upkeep.write_deduplicated_ledger(spark, sf001, f"{scratch}/budget_ledger.parquet")
    before = dep.entity_benchmarks(spark, sf001)
    after = dep.entity_benchmarks(spark, scratch)
    assert _plan(after).count("Exchange") < _plan(before).count("Exchange")
    assert sorted(map(tuple, after.collect())) == sorted(map(tuple, before.collect()))


def test_latest_year_prunes_year_partitions(spark, sf001, scratch):
    from fiscalis.plans import upkeep
    upkeep.write_deduplicated_ledger(spark, sf001, f"{scratch}/budget_ledger.parquet")
    df = dep.entity_benchmarks(spark, scratch)
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(fiscal_year" in plan
    assert "= Subquery subquery" in plan
