"""Reports on the sources, the audit log and the model. Each takes the session and a source.

``reports_sql`` states in DuckDB SQL what each of them must return.
"""

from tidemark.reports.approval import (
    allow_list_review,
    campaign_offer_groups,
    cleanse_reasons,
    offer_usage,
)
from tidemark.reports.log import (
    audit_log_check,
    load_duration_model,
    load_history_daily,
    log_id_lineage,
    log_watermarks,
)
from tidemark.reports.next_load import (
    batch_key_conflicts,
    position_drift,
    routed_source_backlog,
    upsert_preview,
    version_segment_positions,
)
from tidemark.reports.quality import approx_dominant_keys, broken_references, link_hosts
from tidemark.reports.reach import (
    approx_campaign_reach,
    campaign_rollup,
    offer_change_impact,
    segment_reach,
    treatment_facts,
)
from tidemark.reports.reconciliation import (
    approx_load_lag,
    lookback_coverage,
    missed_changes,
    source_deletes,
    stale_loaded_links,
)
from tidemark.reports.scoring import campaign_approval_score
from tidemark.reports.timeline import (
    live_tactics_daily,
    offer_history,
    schedule_slippage,
)

__all__ = [
    "allow_list_review",
    "approx_campaign_reach",
    "approx_dominant_keys",
    "approx_load_lag",
    "audit_log_check",
    "batch_key_conflicts",
    "broken_references",
    "campaign_approval_score",
    "campaign_offer_groups",
    "campaign_rollup",
    "cleanse_reasons",
    "link_hosts",
    "live_tactics_daily",
    "load_duration_model",
    "load_history_daily",
    "log_id_lineage",
    "log_watermarks",
    "lookback_coverage",
    "missed_changes",
    "offer_change_impact",
    "offer_history",
    "offer_usage",
    "position_drift",
    "routed_source_backlog",
    "schedule_slippage",
    "segment_reach",
    "source_deletes",
    "stale_loaded_links",
    "treatment_facts",
    "upsert_preview",
    "version_segment_positions",
]
