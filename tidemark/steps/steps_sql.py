"""DuckDB reference queries for the expected output of each step when run with its default arguments."""

from tidemark.model.model_sql import (
    CATCH_UP_RUN_TS,
    WATERMARK_FLOOR,
    HISTORY_RUN_TS,
    CLEANSE_KEEP_PREDICATE,
    build_model_table_query,
    latest_per_key_sql,
    segment_positions_sql,
    build_model_query,
    version_positions_sql,
    watermark,
)
from tidemark.model.schema import ANALYTICAL_INPUTS, INPUT_TABLES

CAMPAIGN_SOURCE = "SELECT * FROM src_campaign"
INPUT_INVENTORY = " UNION ALL ".join(f"""SELECT '{table.name}' AS input_name,
               '{"destination" if table in ANALYTICAL_INPUTS else "source"}' AS store_name, count(*) AS n_rows
        FROM {table.name}""" for table in INPUT_TABLES)
CHANGED_VERSIONS = build_model_query(
    f"FROM src_version WHERE coalesce(update_dt, created_dt) > {watermark('version')}"
)
NEW_TREATMENT_ROWS = build_model_query(
    f"FROM src_treatment WHERE created_at > {watermark('treatment')}"
)
VERSIONS_OF_INCLUDED_TACTICS = (
    "SELECT id, tactic_id FROM src_version WHERE tactic_id NOT BETWEEN 1259 AND 1286"
)
CURRENT_LINKS = "SELECT * FROM src_link WHERE NOT outdated_flag"
DISTINCT_ASSIGNMENTS = build_model_table_query("FROM treatment_rows")
LATEST_OFFER_RECORDS = """
    SELECT * FROM src_offer QUALIFY row_number() OVER (PARTITION BY id ORDER BY update_dt DESC NULLS LAST) = 1"""

RENAMED_CAMPAIGNS = """
    SELECT * FROM (SELECT * EXCLUDE (created_dt) FROM src_campaign) renamed(
        id_campaign, campaign_name, audience_desc, status, planned_start_dte, planned_end_dte,
        actual_start_dte, actual_end_dte, revision)"""
CAMPAIGN_IDS = "SELECT id::BIGINT AS id_campaign, update_dt FROM src_campaign"
CAMPAIGN_CHANGE_TIMES = """
    SELECT id, created_dt, update_dt, coalesce(update_dt, created_dt) AS modified_ts FROM src_campaign"""
TACTIC_CONSTANTS = build_model_query("""
    SELECT id_tactic, tactic_objective, tactic_status, tactic_setup_type, tactic_type, tactic_publisher
    FROM tactic_rows""")
TACTIC_AUDIENCES = build_model_query(
    """
    SELECT id, audience_criteria, brand_name, audience_desc FROM src_tactic JOIN tactic_rows ON id_tactic = id"""
)
TACTIC_DATES = build_model_query(
    """
    SELECT id_tactic, tactic_start_dte, tactic_end_dte, planned_start_dte, planned_end_dte FROM tactic_rows"""
)
OFFER_NAMES = "SELECT id, name, description, name || '-' || description AS offer_name FROM src_offer"
OFFER_AWARD_TYPES = """
    SELECT s.id, value_amount_type_id, value_amount_type AS award_type
    FROM src_offer s LEFT JOIN src_lookup u ON u.id = value_amount_type_id"""
LINK_DOMAINS = "SELECT id, original_url, regexp_extract(original_url, '^[^/]*') AS domain FROM src_link"
LINK_VERSION_MATCHES = build_model_query(
    "SELECT id_link, id_version, modified_ts FROM link_rows"
)
VERSIONS_BEFORE_LOOKUPS = build_model_query(
    "SELECT id_version, id_tactic, module_id, position_id, version_name, modified_ts FROM model_version"
)
VERSION_LANGUAGES = build_model_query(
    "SELECT id_version, language, language_desc FROM model_version JOIN src_version ON id = id_version"
)
VERSION_LOOKUPS = build_model_query(
    "SELECT id_version, id_content_group, id_offer, placement_type FROM model_version"
)
VERSION_MEMBERSHIPS = build_model_query(
    """
    SELECT id_version, audiencesegment_id
    FROM model_version LEFT JOIN src_segment_version ON placementversion_id = id_version"""
)
ROW_POSITIONS = build_model_query(
    f"SELECT audiencesegment_id, id_version, position_row FROM ({segment_positions_sql('model_version')})"
)
COLUMN_POSITIONS = build_model_query(
    f"SELECT audiencesegment_id, id_version, position_column FROM ({segment_positions_sql('model_version')})"
)


def _pending_rows_sql(table_name: str) -> str:
    return f"{table_name}_rows WHERE stamp > {watermark(table_name)}"


NEXT_CAMPAIGNS = build_model_table_query(
    latest_per_key_sql(_pending_rows_sql("campaign"), "id_campaign")
)
NEXT_TACTICS = build_model_table_query(f"FROM {_pending_rows_sql('tactic')}")
NEXT_VERSIONS = build_model_table_query(
    f"SELECT * EXCLUDE (mentions) FROM ({version_positions_sql(_pending_rows_sql('version'))})"
)
NEXT_OFFERS = build_model_table_query(
    latest_per_key_sql(_pending_rows_sql("offer"), "id_offer")
)
NEXT_LINKS = build_model_table_query(f"FROM {_pending_rows_sql('link')}")
NEXT_TREATMENTS = build_model_table_query(f"FROM {_pending_rows_sql('treatment')}")
FULL_LOAD_SIZES = build_model_query("""
    SELECT table_name, coalesce(sum(mentions), 0)::BIGINT AS row_count
    FROM model_tables LEFT JOIN model_keys USING (table_name) GROUP BY table_name""")
TREATMENT_ID_PAGES = build_model_query(
    "SELECT id // 1000 AS page, string_agg(id, ', ' ORDER BY id) AS ids FROM model_treatment GROUP BY page"
)

LOGGED_VERSION_LOADS = "SELECT * FROM update_log WHERE table_name = 'version'"
LATEST_LOGGED_START = "SELECT max(ingest_start_ts) AS latest_start FROM update_log"
EFFECTIVE_WATERMARKS = build_model_query("SELECT table_name, watermark FROM watermarks")
TACTIC_RUN_TIMESTAMPS = build_model_query(f"""
    WITH history AS (FROM model_tactic WHERE held_from <= {HISTORY_RUN_TS}),
    runs(ingest_start_ts, row_count) AS (
        SELECT {HISTORY_RUN_TS}, count(*) FROM history
        UNION ALL SELECT {CATCH_UP_RUN_TS}, count(*) FROM model_tactic
                  WHERE stamp > {HISTORY_RUN_TS} OR NOT EXISTS (FROM history)
    )
    SELECT 'tactic' AS table_name, ingest_start_ts, true AS ends_in_order, row_count
    FROM runs WHERE row_count > 0""")
REPEATED_CAMPAIGN_LOAD = build_model_query(f"""
    SELECT run_no, IF(rows_written > 0, 'loaded', 'empty') AS status, rows_written,
           count(*) FILTER (rows_written > 0) OVER (ORDER BY run_no) AS log_rows
    FROM (SELECT run_no, count(DISTINCT id_campaign) AS rows_written
          FROM (VALUES (1, {WATERMARK_FLOOR}), (2, {CATCH_UP_RUN_TS})) runs(run_no, since)
          LEFT JOIN campaign_rows ON stamp > since GROUP BY run_no)""")

UPSERTED_OFFERS = build_model_table_query(
    f"""
    FROM offer_rows WHERE stamp > least({WATERMARK_FLOOR}, {watermark("offer")})
    QUALIFY row_number() OVER (PARTITION BY id_offer
                               ORDER BY stamp > {watermark("offer")} DESC, revision DESC NULLS LAST) = 1"""
)
APPENDED_TREATMENTS = build_model_table_query(
    f"FROM treatment_rows WHERE stamp > least({WATERMARK_FLOOR}, {watermark('treatment')})"
)
TACTICS_WITHOUT_REVERSED_PERIODS = build_model_table_query(
    "FROM model_tactic WHERE (tactic_end_dte < tactic_start_dte) IS NOT TRUE"
)
OFFER_LOAD_ENTRY = build_model_query("""
    SELECT 'offer' AS table_name, 'upsert' AS load_type, count(*) OVER () AS row_count, id_offer AS id,
           1::BIGINT AS mentions
    FROM model_offer""")
OFFERS_STREAMED_AFTER_LOAD = build_model_table_query("FROM model_offer")
TREATMENTS_STREAMED_AFTER_LOAD = build_model_table_query("FROM model_treatment")


def _valid_ids_sql(set_name: str) -> str:
    return build_model_query(
        f"SELECT id AS id_{set_name} FROM valid_ids WHERE set_name = '{set_name}'"
    )


VALID_CAMPAIGNS = _valid_ids_sql("campaign")
VALID_TACTICS = _valid_ids_sql("tactic")
VALID_VERSIONS = _valid_ids_sql("version")
VALID_OFFERS = _valid_ids_sql("offer")
VERSIONS_WITH_AN_OFFER = build_model_query(
    "SELECT id_version, id_offer FROM model_version WHERE id_offer IS NOT NULL"
)
ASSIGNED_VERSIONS = "SELECT DISTINCT pv_id AS id_version FROM src_treatment"
TREATMENT_ROWS_OF_VALID_VERSIONS = build_model_query("""
    FROM src_treatment renamed(id, id_treatment, id_version, modified_ts)
    WHERE id_version IN (SELECT id_version FROM valid_version)""")
UNAPPROVED_CAMPAIGNS = build_model_query("""
    SELECT id_campaign, campaign_name, status FROM model_campaign
    WHERE id_campaign NOT IN (SELECT id_campaign FROM allowed_campaigns)""")
CLEANSED_LINKS = build_model_table_query(
    f"FROM model_link WHERE {CLEANSE_KEEP_PREDICATE}"
)
CLEANSED_MODEL_KEYS = build_model_query(
    "SELECT table_name, key_id, count(*) AS n_rows FROM judged_keys WHERE NOT deleted GROUP BY ALL"
)
