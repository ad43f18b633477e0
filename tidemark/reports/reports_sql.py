"""Reference SQL for the expected output of this package's reports with their default arguments."""

from tidemark.model.model_sql import (
    WATERMARK_FLOOR,
    latest_per_key_sql,
    segment_positions_sql,
    build_model_query,
    version_positions_sql,
    watermark,
)

LOG_WATERMARKS = build_model_query("FROM watermarks")

ID_LINEAGE = build_model_query("""
    SELECT table_name, id, count(DISTINCT ingest_start_ts) AS n_loads, count(*) AS n_mentions,
           min(ingest_start_ts) AS first_load_ts, max(ingest_start_ts) AS last_load_ts
    FROM listed GROUP BY ALL""")

INVALID_LOG_ROWS = build_model_query("""
    SELECT table_name, ingest_start_ts, row_count, len(ids) AS n_listed, n_copies,
           len(ids) <> row_count AS count_differs, ingest_end_ts < ingest_start_ts AS ends_early
    FROM log_lists WHERE count_differs OR ends_early OR n_copies > 1""")

DAILY_LOADS = build_model_query("""
    SELECT table_name, ingest_start_ts::DATE AS load_date, count(*) AS n_loads,
           sum(row_count)::BIGINT AS rows_loaded,
           sum(epoch_us(ingest_end_ts) - epoch_us(ingest_start_ts)) / 1e6 AS run_seconds,
           max(epoch_us(ingest_start_ts) - epoch_us(previous)) / 1e6 AS longest_gap_seconds
    FROM (SELECT *, (SELECT max(ingest_start_ts) FROM update_log p
                     WHERE p.table_name = e.table_name AND p.ingest_start_ts < e.ingest_start_ts) AS previous
          FROM log_entries e)
    GROUP BY ALL""")

LOAD_DURATION_REGRESSIONS = build_model_query("""
    WITH loads AS (
        SELECT table_name, row_count, (epoch_us(ingest_end_ts) - epoch_us(ingest_start_ts)) / 1e6 AS duration
        FROM log_entries WHERE ingest_end_ts >= ingest_start_ts
    ),
    lines AS (
        SELECT table_name, regr_intercept(duration, row_count) AS base_seconds,
               regr_slope(duration, row_count) AS seconds_per_row
        FROM loads GROUP BY ALL HAVING count(DISTINCT row_count) > 1
    )
    SELECT * REPLACE (IF(rmse_seconds < 0.0001, 0, rmse_seconds) AS rmse_seconds)
    FROM (SELECT table_name, count(*) AS n_loads, base_seconds, seconds_per_row,
                 sqrt(avg((duration - base_seconds - seconds_per_row * row_count) ** 2)) AS rmse_seconds
          FROM loads LEFT JOIN lines USING (table_name) GROUP BY ALL)""")

_DUE_RECORDS = f"""
    WITH considered AS (
        SELECT table_name, id, stamp FROM stamped WHERE table_name NOT IN ('version', 'link')
        UNION ALL SELECT table_name, id, stamp FROM loadable WHERE table_name IN ('version', 'link')
    ),
    due AS (
        SELECT table_name, id, max(stamp) AS due_ts FROM considered JOIN watermarks USING (table_name)
        WHERE stamp > {WATERMARK_FLOOR} AND stamp <= watermark GROUP BY ALL
    ),
    loaded AS (SELECT table_name, id, max(ingest_end_ts) AS last_loaded_ts FROM listed GROUP BY ALL)
    SELECT *, last_loaded_ts IS NULL OR last_loaded_ts < due_ts AS missed
    FROM due LEFT JOIN loaded USING (table_name, id)"""

MISSED_CHANGES = build_model_query(
    f"SELECT * EXCLUDE (missed) FROM ({_DUE_RECORDS}) WHERE missed"
)

LOOKBACK_COVERAGE = build_model_query(f"""
    SELECT table_name, lookback_days, count(*) FILTER (reread) AS ids_reread,
           count(*) FILTER (missed AND reread) AS ids_recovered,
           count(*) FILTER (missed AND NOT reread) AS ids_still_missing
    FROM (SELECT *, due_ts > watermark - to_days(lookback_days) AS reread
          FROM (SELECT *, unnest([1, 3, 7, 14, 30, 60, 90]) AS lookback_days FROM ({_DUE_RECORDS}))
          JOIN watermarks USING (table_name))
    GROUP BY table_name, lookback_days""")

SOURCE_DELETES = build_model_query("""
    SELECT table_name, id, max(ingest_start_ts) AS last_load_ts
    FROM listed SEMI JOIN model_tables USING (table_name) ANTI JOIN stamped USING (table_name, id)
    GROUP BY ALL""")

STALE_LINKS = build_model_query("""
    SELECT id AS id_link, first_load_ts,
           (SELECT count(DISTINCT v.id) FROM src_link k JOIN src_version v USING (tactic_id, module_id)
            WHERE k.id = loaded.id) AS n_versions
    FROM (SELECT id, min(ingest_start_ts) AS first_load_ts FROM listed WHERE table_name = 'link' GROUP BY id) loaded
    WHERE id IN (SELECT id FROM src_link WHERE outdated_flag)
      AND id NOT IN (SELECT id FROM src_link WHERE NOT outdated_flag)""")

# Exact per-record lags; the report computes approximate percentiles of them.
LOAD_LAGS = build_model_query(f"""
    SELECT table_name, (epoch_us(loaded) - epoch_us(created)) / 1e6 AS lag_seconds
    FROM (SELECT table_name, id, min(ingest_end_ts) AS loaded FROM listed GROUP BY ALL)
    JOIN (SELECT table_name, id, min(created) AS created FROM stamped WHERE created > {WATERMARK_FLOOR} GROUP BY ALL)
    USING (table_name, id)""")

BACKLOG = build_model_query(
    """
    SELECT w.table_name, IF(w.table_name = 'treatment', 'destination', 'source') AS store_name, watermark,
           count(id) AS waiting_rows, count(DISTINCT id) AS waiting_ids,
           min(stamp) AS oldest_ts, max(stamp) AS newest_ts
    FROM watermarks w LEFT JOIN stamped s ON s.table_name = w.table_name AND stamp > watermark GROUP BY ALL"""
)

KEY_CONFLICTS = build_model_query("""
    WITH batch_rows(table_name, key_id, stamp, mentions) AS (
        SELECT 'campaign', id_campaign, stamp, 1 FROM campaign_rows
        UNION ALL SELECT 'offer', id_offer, stamp, 1 FROM offer_rows
        UNION ALL SELECT table_name, id, stamp, mentions FROM loadable WHERE table_name IN ('version', 'link')
        UNION ALL SELECT 'treatment', id_treatment, stamp, 1 FROM treatment_rows
    )
    SELECT table_name, key_id, sum(mentions)::BIGINT AS n_rows
    FROM batch_rows JOIN watermarks USING (table_name)
    WHERE stamp > watermark AND key_id IS NOT NULL GROUP BY ALL HAVING n_rows > 1""")

CAMPAIGN_UPSERT_EFFECTS = build_model_query(f"""
    WITH loaded AS (FROM campaign_rows WHERE stamp > {WATERMARK_FLOOR} AND stamp <= {watermark("campaign")}),
    stored AS ({latest_per_key_sql("loaded", "id_campaign")}),
    arriving AS ({latest_per_key_sql(f"campaign_rows WHERE stamp > {watermark('campaign')}", "id_campaign")}),
    compared AS (
        SELECT a.id_campaign, s.id_campaign IS NULL AS is_new, concat_ws(',',
            IF(a.campaign_name IS DISTINCT FROM s.campaign_name, 'name', NULL),
            IF(a.audience_desc IS DISTINCT FROM s.audience_desc, 'audience', NULL),
            IF(a.status IS DISTINCT FROM s.status, 'current_status', NULL),
            IF(a.planned_start_dte IS DISTINCT FROM s.planned_start_dte, 'planned_start_dt', NULL),
            IF(a.planned_end_dte IS DISTINCT FROM s.planned_end_dte, 'planned_end_dt', NULL),
            IF(a.actual_start_dte IS DISTINCT FROM s.actual_start_dte, 'actual_start_dt', NULL),
            IF(a.actual_end_dte IS DISTINCT FROM s.actual_end_dte, 'actual_end_dt', NULL)) AS differing
        FROM arriving a LEFT JOIN stored s ON s.id_campaign = a.id_campaign
    )
    SELECT id_campaign, IF(is_new, 'insert', IF(differing = '', 'unchanged', 'update')) AS effect,
           IF(is_new, NULL, differing) AS changed_columns
    FROM compared""")

SEGMENT_POSITIONS = build_model_query(
    f"""
    SELECT id_version, audiencesegment_id, id_tactic, position_row, position_column, placement_type
    FROM ({segment_positions_sql(f"version_rows WHERE stamp > {watermark('version')}")})"""
)

POSITION_DRIFT = build_model_query(f"""
    SELECT id_version, b.position_row AS batch_row, b.position_column AS batch_column,
           f.position_row AS full_row, f.position_column AS full_column,
           (batch_row, batch_column) <> (full_row, full_column) AS differs
    FROM ({version_positions_sql(f"model_version WHERE stamp > {watermark('version')}")}) b
    JOIN ({version_positions_sql("model_version")}) f USING (id_version)""")


def _foreign_key_check_sql(foreign_key: str, parent_table: str) -> str:
    orphan_filter = f"FILTER ({foreign_key} IS NOT NULL AND {foreign_key} NOT IN (SELECT p.id FROM {parent_table} p))"
    return f"""SELECT '{foreign_key}' AS ref_name, count(*) AS n_rows, count(*) - count({foreign_key}) AS null_rows,
                      count(*) {orphan_filter} AS dangling_rows, count(DISTINCT {foreign_key}) {orphan_filter} AS dangling_ids
               FROM {foreign_key.partition(".")[0]}"""


FOREIGN_KEY_VIOLATIONS = " UNION ALL ".join(
    [
        _foreign_key_check_sql("src_tactic.campaign_id", "src_campaign"),
        _foreign_key_check_sql("allowed_campaigns.id_campaign", "src_campaign"),
        _foreign_key_check_sql("src_version.tactic_id", "src_tactic"),
        _foreign_key_check_sql("src_link.tactic_id", "src_tactic"),
        _foreign_key_check_sql(
            "src_segment_version.placementversion_id", "src_version"
        ),
        _foreign_key_check_sql("src_treatment.pv_id", "src_version"),
        _foreign_key_check_sql("src_version.module_id", "src_module"),
        _foreign_key_check_sql("src_link.module_id", "src_module"),
        _foreign_key_check_sql("src_module.content_group_id", "src_content_group"),
        _foreign_key_check_sql("src_content_group.offer_id", "src_offer"),
        _foreign_key_check_sql(
            "src_version.vehicle_placement_position_id", "src_lookup"
        ),
        _foreign_key_check_sql("src_offer.value_amount_type_id", "src_lookup"),
        _foreign_key_check_sql("src_lookup.placement_type_id", "src_lookup"),
    ]
)

SKEWED_KEYS = """
    WITH key_values(ref_name, key_id) AS (
        SELECT 'src_treatment.pv_id', pv_id FROM src_treatment
        UNION ALL SELECT 'src_link.tactic_id', tactic_id FROM src_link
        UNION ALL SELECT 'src_version.tactic_id', tactic_id FROM src_version
        UNION ALL SELECT 'src_segment_version.audiencesegment_id', audiencesegment_id FROM src_segment_version
    )
    SELECT ref_name, key_id, count(*) AS approx_rows FROM key_values WHERE key_id IS NOT NULL
    GROUP BY ref_name, key_id QUALIFY count(*) * 100 >= sum(count(*)) OVER (PARTITION BY ref_name)"""

LINK_HOSTS = f"""
    WITH addresses AS (
        SELECT DISTINCT id AS id_link, original_url AS base_url,
               regexp_replace(trim(original_url, ' '), '^(//|[A-Za-z]+://)', '') AS unschemed,
               regexp_replace(regexp_extract(unschemed, '^[^/?#]*'), ':[0-9]+$', '') AS authority
        FROM src_link WHERE NOT outdated_flag AND created_ts > {WATERMARK_FLOOR}
    )
    SELECT id_link, base_url, regexp_extract(base_url, '^[^/]*') AS domain,
           IF(contains(authority, '.') AND regexp_full_match(authority, '[A-Za-z0-9.-]+'),
              lower(authority), NULL) AS host
    FROM addresses"""

APPROVAL_LIST_STATUSES = build_model_query(f"""
    SELECT id_campaign,
           CASE WHEN times IS NULL THEN 'not_approved' WHEN found THEN 'approved' ELSE 'unknown_id' END AS verdict,
           coalesce(times, 0) AS times_listed, status,
           (SELECT count(*) FROM src_tactic WHERE campaign_id = id_campaign) AS n_tactics,
           (SELECT count(*) FROM src_tactic t JOIN src_version ON tactic_id = t.id
            WHERE campaign_id = id_campaign) AS n_versions
    FROM (FROM (SELECT id_campaign, count(*) AS times FROM allowed_campaigns GROUP BY ALL)
          FULL JOIN (SELECT id_campaign, status, true AS found FROM ({latest_per_key_sql("campaign_rows", "id_campaign")}))
          USING (id_campaign))
    WHERE id_campaign IS NOT NULL""")

CLEANSE_REASONS = build_model_query(
    """
    SELECT v.id_version, v.id_tactic, id_campaign,
           CASE WHEN t.id_tactic IS NULL THEN 'tactic_missing' WHEN id_campaign IS NULL THEN 'no_campaign'
                ELSE 'not_approved' END AS reason,
           (SELECT count(*) FROM model_treatment a WHERE a.id_version = v.id_version) AS n_assignments
    FROM model_version v LEFT JOIN model_tactic t ON t.id_tactic = v.id_tactic
    WHERE v.id_version NOT IN (SELECT id_version FROM valid_version) AND EXISTS (FROM valid_version)"""
)

OFFER_USAGE = build_model_query("""
    SELECT o.id_offer, count(v.id_version) AS n_versions, count(ok.id_version) AS n_valid_versions,
           count(DISTINCT id_campaign) AS n_campaigns,
           CASE WHEN n_versions = 0 THEN 'unused' WHEN n_valid_versions = 0 THEN 'invalid_only'
                WHEN n_valid_versions = n_versions THEN 'valid_only' ELSE 'mixed' END AS usage_kind
    FROM model_offer o
    LEFT JOIN model_version v ON v.id_offer = o.id_offer
    LEFT JOIN valid_version ok ON ok.id_version = v.id_version
    GROUP BY o.id_offer""")

CAMPAIGN_GROUPS = """
    WITH RECURSIVE uses AS (
        SELECT DISTINCT campaign_id, offer_id
        FROM src_version JOIN src_tactic t ON t.id = tactic_id JOIN src_module m ON m.id = module_id
        JOIN src_content_group g ON g.id = content_group_id
    ),
    neighbours(one, other) AS (SELECT DISTINCT a.campaign_id, b.campaign_id FROM uses a JOIN uses b USING (offer_id)),
    reached(origin, id_campaign) AS (
        SELECT DISTINCT campaign_id, campaign_id FROM src_tactic
        WHERE campaign_id IS NOT NULL AND campaign_id NOT IN (SELECT one FROM neighbours WHERE other < one)
        UNION SELECT origin, other FROM reached JOIN neighbours ON one = id_campaign WHERE other > origin
    )
    SELECT id_campaign, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
           count(*) FILTER (approved) OVER (PARTITION BY group_id) AS n_approved
    FROM (SELECT id_campaign, min(origin) AS group_id,
                 id_campaign IN (SELECT id_campaign FROM allowed_campaigns) AS approved
          FROM reached GROUP BY id_campaign)"""

# Training and evaluation data for the approval model; its scores have no SQL equivalent.
LABELLED_CAMPAIGNS = """
    SELECT id AS id_campaign,
           CASE WHEN created_dt < TIMESTAMP '2024-11-01' THEN 'train'
                WHEN created_dt < TIMESTAMP '2025-02-28' THEN 'test' ELSE 'unreviewed' END AS split_name,
           EXISTS (FROM allowed_campaigns a WHERE a.id_campaign = id) AS approved, current_status
    FROM src_campaign QUALIFY row_number() OVER (PARTITION BY id ORDER BY update_dt DESC NULLS LAST) = 1"""

TREATMENT_FACTS = build_model_query(
    """
    SELECT id, id_treatment, id_version, a.modified_ts, id_tactic, language_desc, id_campaign, tactic_channel,
           campaign_name, id_offer, offer_name
    FROM model_treatment a JOIN valid_version USING (id_version)
    LEFT JOIN model_campaign USING (id_campaign) LEFT JOIN model_offer USING (id_offer)"""
)

CAMPAIGN_ROLLUP = build_model_query(
    """
    WITH links AS (FROM model_link JOIN valid_version USING (id_version)),
    assignments AS (FROM model_treatment JOIN valid_version USING (id_version))
    SELECT c AS id_campaign,
           (SELECT count(*) FROM model_tactic t WHERE t.id_campaign = c) AS n_tactics,
           (SELECT count(*) FROM valid_version v WHERE v.id_campaign = c) AS n_versions,
           (SELECT count(DISTINCT id_offer) FROM valid_version v WHERE v.id_campaign = c) AS n_offers,
           (SELECT count(DISTINCT id_link) FROM links k WHERE k.id_campaign = c) AS n_links,
           (SELECT count(*) FROM assignments a WHERE a.id_campaign = c) AS n_assignments,
           (SELECT count(DISTINCT id_treatment) FROM assignments a WHERE a.id_campaign = c) AS n_treatments
    FROM (SELECT DISTINCT id_campaign AS c FROM allowed_campaigns) WHERE c IS NOT NULL"""
)

SEGMENT_REACH = build_model_query("""
    SELECT audiencesegment_id, count(DISTINCT id_version) AS n_versions, count(DISTINCT id_campaign) AS n_campaigns,
           count(DISTINCT id) AS n_assignments, count(DISTINCT id_treatment) AS n_treatments
    FROM valid_version LEFT JOIN model_treatment USING (id_version)
    LEFT JOIN src_segment_version ON placementversion_id = id_version
    GROUP BY ALL""")

OFFER_CHANGE_IMPACT = build_model_query(f"""
    SELECT id_offer, changed_ts, count(DISTINCT v.id) AS n_versions, count(DISTINCT tactic_id) AS n_tactics,
           count(DISTINCT campaign_id) AS n_campaigns, count(DISTINCT treatment_id) AS n_treatments
    FROM (SELECT id_offer, max(stamp) AS changed_ts FROM offer_rows WHERE stamp > {watermark("offer")} GROUP BY ALL)
    LEFT JOIN src_content_group g ON offer_id = id_offer
    LEFT JOIN src_module m ON content_group_id = g.id
    LEFT JOIN src_version v ON module_id = m.id
    LEFT JOIN src_tactic t ON t.id = tactic_id
    LEFT JOIN src_treatment ON pv_id = v.id
    GROUP BY ALL""")

# Exact distinct counts that the campaign reach report approximates.
EXACT_CAMPAIGN_REACH = build_model_query("""
    SELECT id_campaign, month_start, count(DISTINCT id_treatment) AS n_treatments
    FROM (SELECT id_campaign, date_trunc('month', a.modified_ts)::DATE AS month_start, id_treatment
          FROM model_treatment a JOIN valid_version USING (id_version) WHERE id_treatment IS NOT NULL)
    GROUP BY CUBE (id_campaign, month_start) HAVING count(*) > 0""")

OFFER_PERIODS = f"""
    WITH states AS (
        SELECT *, coalesce(update_dt, created_dt) AS valid_from,
               (value_amount, value_amount_type_id, current_status) AS terms
        FROM (SELECT DISTINCT * FROM src_offer) WHERE valid_from > {WATERMARK_FLOOR}
    ),
    openers AS (
        FROM states QUALIFY terms IS DISTINCT FROM lag(terms) OVER (PARTITION BY id ORDER BY update_dt NULLS FIRST)
    )
    SELECT s.id AS id_offer, row_number() OVER saved AS period_no, value_amount AS award_value,
           u.value_amount_type AS award_type, current_status AS status, valid_from,
           lead(valid_from) OVER saved AS valid_to
    FROM openers s LEFT JOIN src_lookup u ON u.id = value_amount_type_id
    WINDOW saved AS (PARTITION BY s.id ORDER BY update_dt NULLS FIRST)"""

LIVE_TACTICS = build_model_query("""
    SELECT day::DATE AS live_date, tactic_channel, count(*) AS n_tactics, count(DISTINCT id_campaign) AS n_campaigns
    FROM generate_series(DATE '2024-01-01', DATE '2025-03-31', INTERVAL 1 DAY) days(day)
    JOIN valid_tactic ON day BETWEEN tactic_start_dte AND coalesce(tactic_end_dte, DATE '2025-03-31')
    GROUP BY ALL""")

SCHEDULE_SLIPPAGE = build_model_query("""
    SELECT tactic_channel, date_trunc('month', planned_start_dte)::DATE AS planned_month, count(*) AS n_tactics,
           count(slip) AS n_started, count(*) FILTER (slip > 0) AS n_late,
           avg(slip) AS mean_slip_days, max(slip) AS max_slip_days
    FROM (SELECT *, tactic_start_dte - planned_start_dte AS slip FROM valid_tactic)
    WHERE planned_start_dte IS NOT NULL GROUP BY ALL""")
