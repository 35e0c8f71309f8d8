"""Registry of the jobs that run on a data directory, keyed by name. The CLI exposes exactly these."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from careledger.plans.classification import adoption, coverage, variants
from careledger.plans.cleaning import extracts, reports, rules
from careledger.plans.facilities import history, maps, peers
from careledger.plans.loading import (
    corrections,
    creation,
    deliveries,
    loads,
    refresh,
    restart,
)
from careledger.plans.models import denial_risk, forecast, rule_kinds
from careledger.plans.publishing import (
    classified_table,
    csv_export,
    database_sync,
    documents,
    sql_tables,
    sql_views,
    views,
)
from careledger.plans.quality import delivered, repair, stored, unchecked
from careledger.plans.reports import anomalies, denials, production
from careledger.plans.staffing import careers, networks, workload
from careledger.streaming import claims, directory, report_batches

_JOB_FUNCTIONS = (
    creation.create_warehouse,
    loads.load_warehouse,
    loads.load_reference_tables,
    loads.load_facilities,
    loads.load_rules,
    loads.load_roster,
    loads.load_claims,
    restart.load_restart,
    refresh.monthly_refresh,
    refresh.month_end_run,
    corrections.lost_corrections,
    corrections.merge_claim_corrections,
    deliveries.csv_scan,
    reports.parse_report_lines,
    reports.report_batch_guards,
    reports.consolidate_reports,
    extracts.clean_facility_extract,
    extracts.clean_roster_extract,
    extracts.extract_short_names,
    extracts.derive_primary_care_list,
    rules.clean_rules,
    delivered.required_and_type_violations,
    delivered.domain_violations,
    delivered.duplicate_keys,
    delivered.orphan_preflight,
    stored.foreign_key_violations,
    stored.blocked_deletes,
    stored.stored_key_conflicts,
    stored.double_counted_claims,
    stored.report_reconciliation,
    repair.repair_warehouse,
    unchecked.admit_unchecked_rows,
    unchecked.unchecked_rule_audit,
    views.classified_claims,
    views.denied_claims,
    views.facility_directory,
    sql_views.publish_views,
    sql_tables.register_tables,
    classified_table.refresh_classified_table,
    documents.claims_with_parents,
    documents.roster_with_parents,
    documents.facility_with_children,
    documents.catalogue_children,
    csv_export.monthly_csv_export,
    database_sync.database_sync,
    coverage.classification_coverage,
    coverage.unmapped_pairs,
    coverage.rule_level_audit,
    coverage.frequent_pairs,
    variants.documented_care_level,
    variants.manual_review_queue,
    variants.monthly_primary_care_list,
    variants.reclassify_by_monthly_list,
    variants.rule_change_impact,
    adoption.adopt_classification,
    production.care_level_by_month,
    production.production_cube,
    production.facility_scorecard,
    production.top_procedures,
    production.specialty_trends,
    denials.denials_by_reason,
    denials.ceiling_streaks,
    denials.financial_losses,
    denials.denial_audit_sample,
    anomalies.unit_price_outliers,
    anomalies.volume_anomalies,
    anomalies.approx_quantity_quantiles,
    history.facility_history,
    history.backfill_snapshots,
    history.billing_status_gaps,
    maps.facility_map,
    maps.nearest_hospital,
    maps.facility_sites,
    peers.similar_facilities,
    peers.facility_peer_groups,
    workload.same_month_join,
    workload.staff_productivity,
    workload.team_directory,
    workload.overbooked_staff,
    careers.staff_turnover,
    careers.staff_spells,
    careers.approx_distinct_staff,
    networks.shared_staff_networks,
    networks.staff_flow_rank,
    rule_kinds.suggest_rule_kinds,
    denial_risk.denial_risk,
    forecast.production_forecast,
    claims.stream_load_claims,
    claims.stream_care_level_totals,
    claims.stream_orphan_hold,
    directory.stream_facility_directory,
    report_batches.stream_consolidate_reports,
    report_batches.stream_report_arrivals,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job for job in _JOB_FUNCTIONS
}
