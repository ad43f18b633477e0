"""Every job returns what its SQL states: on sample tables, on odd ones, on empty ones, and without shortcuts."""

import pytest

from tests.support.results import assert_matches_sql
from tidemark import reports
from tidemark.plans import (
    backfill,
    cleanse,
    plans_sql,
    quarantine,
    repair,
    replay,
    takeover,
)
from tidemark.reports import reports_sql
from tidemark.session import map_concurrently
from tidemark.steps import (
    STEPS,
    batches,
    progress,
    selecting,
    shaping,
    steps_sql,
    validity,
    writing,
)
from tidemark.streaming import entities as entity_streams
from tidemark.streaming import links as link_streams
from tidemark.streaming import streaming_sql
from tidemark.streaming import treatments as treatment_streams

JOB_SQL = {
    backfill.backfill_links_of_new_versions: plans_sql.MISSED_LINK_PAIRS,
    backfill.backfill_versions_by_month: plans_sql.MONTHLY_VERSIONS,
    backfill.rebuild_version_table: plans_sql.REBUILT_VERSIONS,
    cleanse.cleanse_model: plans_sql.REMAINING_ROWS_PER_KEY,
    cleanse.cleanse_treatments: plans_sql.CLEANSED_TREATMENTS,
    cleanse.valid_id_sets: plans_sql.VALID_ID_SETS,
    quarantine.unloadable_rows: plans_sql.UNLOADABLE_ROWS,
    repair.delete_outdated_links: plans_sql.LINKS_NOT_OUTDATED,
    replay.load_campaign: plans_sql.LOADED_CAMPAIGNS,
    replay.load_link: plans_sql.LOADED_LINKS,
    replay.load_offer: plans_sql.LOADED_OFFERS,
    replay.load_tactic: plans_sql.LOADED_TACTICS,
    replay.load_treatment: plans_sql.LOADED_TREATMENTS,
    replay.load_version: plans_sql.LOADED_VERSIONS,
    replay.refresh_unchanged_sources: plans_sql.RERUN_REPORT,
    replay.replay_refreshes: plans_sql.REPLAYED_REFRESHES,
    replay.upsert_links_by_key: plans_sql.LINKS_BY_KEY,
    replay.upsert_treatments_by_key: plans_sql.TREATMENTS_BY_KEY,
    takeover.take_over_model: plans_sql.MIGRATION_REPORT,
}

REPORT_SQL = {
    reports.allow_list_review: reports_sql.APPROVAL_LIST_STATUSES,
    reports.approx_dominant_keys: reports_sql.SKEWED_KEYS,
    reports.audit_log_check: reports_sql.INVALID_LOG_ROWS,
    reports.batch_key_conflicts: reports_sql.KEY_CONFLICTS,
    reports.broken_references: reports_sql.FOREIGN_KEY_VIOLATIONS,
    reports.campaign_offer_groups: reports_sql.CAMPAIGN_GROUPS,
    reports.campaign_rollup: reports_sql.CAMPAIGN_ROLLUP,
    reports.cleanse_reasons: reports_sql.CLEANSE_REASONS,
    reports.link_hosts: reports_sql.LINK_HOSTS,
    reports.live_tactics_daily: reports_sql.LIVE_TACTICS,
    reports.load_duration_model: reports_sql.LOAD_DURATION_REGRESSIONS,
    reports.load_history_daily: reports_sql.DAILY_LOADS,
    reports.log_id_lineage: reports_sql.ID_LINEAGE,
    reports.log_watermarks: reports_sql.LOG_WATERMARKS,
    reports.lookback_coverage: reports_sql.LOOKBACK_COVERAGE,
    reports.missed_changes: reports_sql.MISSED_CHANGES,
    reports.offer_change_impact: reports_sql.OFFER_CHANGE_IMPACT,
    reports.offer_history: reports_sql.OFFER_PERIODS,
    reports.offer_usage: reports_sql.OFFER_USAGE,
    reports.position_drift: reports_sql.POSITION_DRIFT,
    reports.routed_source_backlog: reports_sql.BACKLOG,
    reports.schedule_slippage: reports_sql.SCHEDULE_SLIPPAGE,
    reports.segment_reach: reports_sql.SEGMENT_REACH,
    reports.source_deletes: reports_sql.SOURCE_DELETES,
    reports.stale_loaded_links: reports_sql.STALE_LINKS,
    reports.treatment_facts: reports_sql.TREATMENT_FACTS,
    reports.upsert_preview: reports_sql.CAMPAIGN_UPSERT_EFFECTS,
    reports.version_segment_positions: reports_sql.SEGMENT_POSITIONS,
}

STREAM_SQL = {
    entity_streams.stream_append_link: streaming_sql.STREAMED_LINKS,
    entity_streams.stream_append_treatment: streaming_sql.STREAMED_TREATMENTS,
    entity_streams.stream_refresh_all: streaming_sql.STREAMED_REFRESH_REPORT,
    entity_streams.stream_upsert_campaign: streaming_sql.STREAMED_CAMPAIGNS,
    entity_streams.stream_upsert_offer: streaming_sql.STREAMED_OFFERS,
    entity_streams.stream_upsert_tactic: streaming_sql.STREAMED_TACTICS,
    entity_streams.stream_upsert_version: streaming_sql.STREAMED_VERSIONS,
    link_streams.stream_links_with_versions: streaming_sql.LINK_VERSION_PAIRS,
    treatment_streams.stream_cleanse_treatments: streaming_sql.TREATMENTS_WITH_KEPT_FLAG,
    treatment_streams.stream_treatment_volume: streaming_sql.HOURLY_VOLUME,
}

STEP_SQL = {
    batches.full_load_sizes: steps_sql.FULL_LOAD_SIZES,
    batches.next_campaigns: steps_sql.NEXT_CAMPAIGNS,
    batches.next_links: steps_sql.NEXT_LINKS,
    batches.next_offers: steps_sql.NEXT_OFFERS,
    batches.next_tactics: steps_sql.NEXT_TACTICS,
    batches.next_treatments: steps_sql.NEXT_TREATMENTS,
    batches.next_versions: steps_sql.NEXT_VERSIONS,
    batches.treatment_id_pages: steps_sql.TREATMENT_ID_PAGES,
    progress.latest_logged_start: steps_sql.LATEST_LOGGED_START,
    progress.logged_loads: steps_sql.LOGGED_VERSION_LOADS,
    progress.next_link_load: steps_sql.NEXT_LINKS,
    progress.repeated_campaign_load: steps_sql.REPEATED_CAMPAIGN_LOAD,
    progress.tactic_run_stamps: steps_sql.TACTIC_RUN_TIMESTAMPS,
    progress.watermarks_in_force: steps_sql.EFFECTIVE_WATERMARKS,
    selecting.changed_versions: steps_sql.CHANGED_VERSIONS,
    selecting.checked_campaign_source: steps_sql.CAMPAIGN_SOURCE,
    selecting.current_offer_states: steps_sql.LATEST_OFFER_RECORDS,
    selecting.distinct_assignments: steps_sql.DISTINCT_ASSIGNMENTS,
    selecting.input_inventory: steps_sql.INPUT_INVENTORY,
    selecting.links_known_current: steps_sql.CURRENT_LINKS,
    selecting.new_deliveries: steps_sql.NEW_TREATMENT_ROWS,
    selecting.versions_of_included_tactics: steps_sql.VERSIONS_OF_INCLUDED_TACTICS,
    shaping.campaign_change_times: steps_sql.CAMPAIGN_CHANGE_TIMES,
    shaping.campaign_ids: steps_sql.CAMPAIGN_IDS,
    shaping.column_positions: steps_sql.COLUMN_POSITIONS,
    shaping.link_domains: steps_sql.LINK_DOMAINS,
    shaping.link_version_matches: steps_sql.LINK_VERSION_MATCHES,
    shaping.offer_award_types: steps_sql.OFFER_AWARD_TYPES,
    shaping.offer_names: steps_sql.OFFER_NAMES,
    shaping.renamed_campaigns: steps_sql.RENAMED_CAMPAIGNS,
    shaping.row_positions: steps_sql.ROW_POSITIONS,
    shaping.tactic_audiences: steps_sql.TACTIC_AUDIENCES,
    shaping.tactic_dates: steps_sql.TACTIC_DATES,
    shaping.tactic_fixed_values: steps_sql.TACTIC_CONSTANTS,
    shaping.version_languages: steps_sql.VERSION_LANGUAGES,
    shaping.version_lookups: steps_sql.VERSION_LOOKUPS,
    shaping.version_memberships: steps_sql.VERSION_MEMBERSHIPS,
    shaping.versions_before_lookups: steps_sql.VERSIONS_BEFORE_LOOKUPS,
    validity.assigned_versions: steps_sql.ASSIGNED_VERSIONS,
    validity.campaigns_not_on_the_list: steps_sql.UNAPPROVED_CAMPAIGNS,
    validity.cleansed_links: steps_sql.CLEANSED_LINKS,
    validity.cleansed_model_keys: steps_sql.CLEANSED_MODEL_KEYS,
    validity.deliveries_of_valid_versions: steps_sql.TREATMENT_ROWS_OF_VALID_VERSIONS,
    validity.valid_campaigns: steps_sql.VALID_CAMPAIGNS,
    validity.valid_offers: steps_sql.VALID_OFFERS,
    validity.valid_tactics: steps_sql.VALID_TACTICS,
    validity.valid_versions: steps_sql.VALID_VERSIONS,
    validity.versions_with_an_offer: steps_sql.VERSIONS_WITH_AN_OFFER,
    writing.appended_treatments: steps_sql.APPENDED_TREATMENTS,
    writing.offer_load_entry: steps_sql.OFFER_LOAD_ENTRY,
    writing.offers_streamed_after_a_load: steps_sql.OFFERS_STREAMED_AFTER_LOAD,
    writing.tactics_without_reversed_periods: steps_sql.TACTICS_WITHOUT_REVERSED_PERIODS,
    writing.treatments_streamed_after_a_load: steps_sql.TREATMENTS_STREAMED_AFTER_LOAD,
    writing.upserted_offers: steps_sql.UPSERTED_OFFERS,
}

ALL_SQL = JOB_SQL | REPORT_SQL | STREAM_SQL | STEP_SQL


@pytest.mark.parametrize("job", ALL_SQL, ids=lambda job: job.__name__)
def test_result_matches_sql(
    job, spark, spark_at_scale, sample_tables, odd_tables, empty_tables
):
    def compare(trial):
        session, folder = trial
        assert_matches_sql(job(session, folder), folder, ALL_SQL[job])

    trials = [
        (spark, sample_tables),
        (spark, odd_tables),
        (spark, empty_tables),
        (spark_at_scale, odd_tables),
    ]
    map_concurrently(spark, compare, trials)


def test_every_step_is_compared():
    assert set(STEP_SQL) == set(STEPS.values())
