"""Every job with a SQL statement of its result equals that SQL run by DuckDB.

Runs over the regular tables and over the small dirty copy (nulls, repeated
rows, repeated keys, padded codes).
"""

import pytest

from fiscalis.plans import department as dep
from fiscalis.plans import history
from fiscalis.plans import national as nat
from fiscalis.plans import streams
from fiscalis.plans import upkeep

from oracle import diff, duck

CASES = {
    "entity_benchmarks": (dep.entity_benchmarks, dep.ENTITY_BENCHMARKS_SQL),
    "share_above_benchmark": (dep.share_above_benchmark, dep.SHARE_ABOVE_BENCHMARK_SQL),
    "best_and_worst": (dep.best_and_worst, dep.BEST_AND_WORST_SQL),
    "local_profile": (dep.local_profile, dep.LOCAL_PROFILE_SQL),
    "benchmark_gaps": (dep.benchmark_gaps, dep.BENCHMARK_GAPS_SQL),
    "radar_scores": (dep.radar_scores, dep.RADAR_SCORES_SQL),
    "top_financing": (dep.top_financing, dep.TOP_FINANCING_SQL),
    "department_scope": (dep.department_scope, dep.DEPARTMENT_SCOPE_SQL),
    "member_selection": (dep.member_selection, dep.MEMBER_SELECTION_SQL),
    "filter_options": (dep.filter_options, dep.FILTER_OPTIONS_SQL),
    "default_entities": (dep.default_entities, dep.DEFAULT_ENTITIES_SQL),
    "overview_kpis": (dep.overview_kpis, dep.OVERVIEW_KPIS_SQL),
    "trait_filter": (dep.trait_filter, dep.TRAIT_FILTER_SQL),
    "savings_alerts": (dep.savings_alerts, dep.SAVINGS_ALERTS_SQL),
    "alert_count": (dep.alert_count, dep.ALERT_COUNT_SQL),
    "first_alerts": (dep.first_alerts, dep.FIRST_ALERTS_SQL),
    "threshold_alerts": (dep.threshold_alerts, dep.THRESHOLD_ALERTS_SQL),
    "report_figures": (dep.report_figures, dep.REPORT_FIGURES_SQL),
    "display_entity_table": (dep.display_entity_table, dep.DISPLAY_ENTITY_TABLE_SQL),
    "export_selection": (dep.export_selection, dep.EXPORT_SELECTION_SQL),
    "yearly_trends": (dep.yearly_trends, dep.YEARLY_TRENDS_SQL),
    "trend_changes": (dep.trend_changes, dep.TREND_CHANGES_SQL),
    "latest_change": (dep.latest_change, dep.LATEST_CHANGE_SQL),
    "period_mean": (dep.period_mean, dep.PERIOD_MEAN_SQL),
    "threshold_crossings": (dep.threshold_crossings, dep.THRESHOLD_CROSSINGS_SQL),
    "significant_changes": (dep.significant_changes, dep.SIGNIFICANT_CHANGES_SQL),
    "persistent_danger": (dep.persistent_danger, dep.PERSISTENT_DANGER_SQL),
    "entity_trend_slopes": (dep.entity_trend_slopes, dep.ENTITY_TREND_SLOPES_SQL),
    "geocode_entities": (dep.geocode_entities, dep.GEOCODE_ENTITIES_SQL),
    "savings_bands": (dep.savings_bands, dep.SAVINGS_BANDS_SQL),
    "map_points": (dep.map_points, dep.MAP_POINTS_SQL),
    "assign_zones": (dep.assign_zones, dep.ASSIGN_ZONES_SQL),
    "zone_summary": (dep.zone_summary, dep.ZONE_SUMMARY_SQL),
    "unmatched_places": (dep.unmatched_places, dep.UNMATCHED_PLACES_SQL),
    "service_classification": (dep.service_classification, dep.SERVICE_CLASSIFICATION_SQL),
    "service_mix": (dep.service_mix, dep.SERVICE_MIX_SQL),
    "annex_budget_inventory": (dep.annex_budget_inventory, dep.ANNEX_BUDGET_INVENTORY_SQL),
    "national_kpis": (nat.national_kpis, nat.NATIONAL_KPIS_SQL),
    "national_alerts_summary": (nat.national_alerts_summary, nat.NATIONAL_ALERTS_SUMMARY_SQL),
    "national_entity_benchmarks": (nat.national_entity_benchmarks,
                                   nat.NATIONAL_ENTITY_BENCHMARKS_SQL),
    "national_benchmark_share": (nat.national_benchmark_share, nat.NATIONAL_BENCHMARK_SHARE_SQL),
    "national_best_and_worst": (nat.national_best_and_worst, nat.NATIONAL_BEST_AND_WORST_SQL),
    "national_top_financing": (nat.national_top_financing, nat.NATIONAL_TOP_FINANCING_SQL),
    "national_service_mix": (nat.national_service_mix, nat.NATIONAL_SERVICE_MIX_SQL),
    "national_zone_summary": (nat.national_zone_summary, nat.NATIONAL_ZONE_SUMMARY_SQL),
    "national_trends": (nat.national_trends, nat.NATIONAL_TRENDS_SQL),
    "national_trend_changes": (nat.national_trend_changes, nat.NATIONAL_TREND_CHANGES_SQL),
    "national_profile_by_stratum": (nat.national_profile_by_stratum,
                                    nat.NATIONAL_PROFILE_BY_STRATUM_SQL),
    "group_summary": (nat.group_summary, nat.GROUP_SUMMARY_SQL),
    "entity_measure_matrix": (nat.entity_measure_matrix, nat.ENTITY_MEASURE_MATRIX_SQL),
    "band_counts": (nat.band_counts, nat.BAND_COUNTS_SQL),
    "homonym_entities": (nat.homonym_entities, nat.HOMONYM_ENTITIES_SQL),
    "deduplicate_ledger": (upkeep.deduplicate_ledger, upkeep.DEDUPLICATE_LEDGER_SQL),
    "validate_ledger": (upkeep.validate_ledger, upkeep.VALIDATE_LEDGER_SQL),
    "merge_ledger_revisions": (upkeep.merge_ledger_revisions, upkeep.MERGE_LEDGER_REVISIONS_SQL),
    "revision_changes": (upkeep.revision_changes, upkeep.REVISION_CHANGES_SQL),
    "stale_sent_alerts": (upkeep.stale_sent_alerts, upkeep.STALE_SENT_ALERTS_SQL),
    "daily_digest": (upkeep.daily_digest, upkeep.DAILY_DIGEST_SQL),
    "weekly_digest": (upkeep.weekly_digest, upkeep.WEEKLY_DIGEST_SQL),
    "monthly_digest": (upkeep.monthly_digest, upkeep.MONTHLY_DIGEST_SQL),
    "quarterly_digest": (upkeep.quarterly_digest, upkeep.QUARTERLY_DIGEST_SQL),
    "stream_ledger_ingest": (streams.stream_ledger_ingest, upkeep.DEDUPLICATE_LEDGER_SQL),
    "new_alerts_stream": (streams.new_alerts_stream, streams.NEW_ALERTS_STREAM_SQL),
    "daily_digest_stream": (streams.daily_digest_stream, upkeep.DAILY_DIGEST_SQL),
    "stream_threshold_alerts": (streams.stream_threshold_alerts,
                                streams.STREAM_THRESHOLD_ALERTS_SQL),
    "closed_day_digest_stream": (streams.closed_day_digest_stream,
                                 streams.CLOSED_DAY_DIGEST_STREAM_SQL),
    "ledger_history": (history.ledger_history, history.LEDGER_HISTORY_SQL),
    "reports_as_of": (history.reports_as_of, history.REPORTS_AS_OF_SQL),
    "alert_episodes": (history.alert_episodes, history.ALERT_EPISODES_SQL),
    "alert_corrections": (history.alert_corrections, history.ALERT_CORRECTIONS_SQL),
    "territory_figures": (nat.territory_figures, nat.TERRITORY_FIGURES_SQL),
    "stratum_benchmarks": (nat.stratum_benchmarks, nat.STRATUM_BENCHMARKS_SQL),
    "nearest_peers": (nat.nearest_peers, nat.NEAREST_PEERS_SQL),
    "debt_indicators": (nat.debt_indicators, nat.DEBT_INDICATORS_SQL),
    "report_triggers": (nat.report_triggers, nat.REPORT_TRIGGERS_SQL),
    "closed_period_rollups": (streams.closed_period_rollups, streams.CLOSED_PERIOD_ROLLUPS_SQL),
    "corrected_kpis_stream": (streams.corrected_kpis_stream, streams.CORRECTED_KPIS_STREAM_SQL),
    "savings_changes_stream": (streams.savings_changes_stream, streams.SAVINGS_CHANGES_STREAM_SQL),
}


@pytest.fixture(scope="module")
def connections(sf001, odd):
    return {"sf0.01": (sf001, duck(sf001)), "odd": (odd, duck(odd))}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_sql(spark, connections, name, tables):
    job, sql = CASES[name]
    tables_dir, con = connections[tables]
    problem = diff(job(spark, tables_dir), sql, con)
    assert problem is None, f"{name} on {tables}: {problem}"
