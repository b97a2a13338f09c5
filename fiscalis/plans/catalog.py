"""Every job by name, for the command line and for schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fiscalis.plans import analytics, department, history, ingest, national, streams, upkeep

Job = Callable[..., DataFrame]


def jobs() -> dict[str, Job]:
    """Name to job; every job takes (spark, tables_dir) and returns a DataFrame."""
    modules = (department, national, ingest, upkeep, history, streams, analytics)
    names = {
        department: ["entity_benchmarks", "share_above_benchmark", "best_and_worst",
                     "local_profile", "benchmark_gaps", "radar_scores", "top_financing",
                     "department_scope", "member_selection", "filter_options",
                     "default_entities", "overview_kpis", "trait_filter", "savings_alerts",
                     "alert_count", "first_alerts", "threshold_alerts", "report_figures",
                     "report_text", "display_entity_table", "export_selection",
                     "yearly_trends", "trend_changes", "latest_change", "period_mean",
                     "threshold_crossings", "significant_changes", "persistent_danger",
                     "entity_trend_slopes", "geocode_entities", "savings_bands", "map_points",
                     "assign_zones", "zone_summary", "unmatched_places",
                     "service_classification", "service_mix", "annex_budget_inventory"],
        national: ["national_kpis", "national_alerts_summary", "national_entity_benchmarks",
                   "national_benchmark_share", "national_best_and_worst",
                   "national_top_financing", "national_service_mix", "national_zone_summary",
                   "national_trends", "national_trend_changes", "national_profile_by_stratum",
                   "group_summary", "entity_measure_matrix", "band_counts", "homonym_entities",
                   "territory_figures", "stratum_benchmarks", "nearest_peers", "debt_indicators",
                   "report_triggers"],
        ingest: ["ingest_ledger_extracts", "extract_file_report", "header_mapping_report",
                 "rejected_extract_files", "extract_benchmarks", "combined_ledger",
                 "extend_ledger", "refresh_benchmarks", "refresh_dashboard"],
        upkeep: ["deduplicate_ledger", "validate_ledger", "merge_ledger_revisions",
                 "revision_changes", "stale_sent_alerts", "daily_digest", "weekly_digest",
                 "monthly_digest", "quarterly_digest"],
        streams: ["stream_ledger_ingest", "new_alerts_stream", "daily_digest_stream",
                  "closed_day_digest_stream", "stream_threshold_alerts",
                  "closed_period_rollups", "corrected_kpis_stream", "savings_changes_stream"],
        history: ["ledger_history", "reports_as_of", "alert_episodes", "alert_corrections"],
        analytics: ["approx_entity_count", "approx_savings_quantiles", "approx_frequent_labels",
                    "peer_clusters", "savings_forecast"],
    }
    return {n: getattr(m, n) for m in modules for n in names[m]}


def run(spark: SparkSession, name: str, tables_dir: str, **kwargs) -> DataFrame:
    """Run one job by name; extra keyword arguments go to the job."""
    return jobs()[name](spark, tables_dir, **kwargs)
