"""Reference SQL for what the streams write to an empty warehouse, regardless of micro-batch boundaries."""

from tidemark.model.model_sql import (
    CLEANSE_KEEP_PREDICATE,
    build_model_table_query,
    build_model_query,
    version_positions_sql,
)

STREAMED_CAMPAIGNS = build_model_table_query("FROM model_campaign")
STREAMED_TACTICS = build_model_table_query("FROM model_tactic")
STREAMED_OFFERS = build_model_table_query("FROM model_offer")
STREAMED_LINKS = build_model_table_query("FROM model_link")
STREAMED_TREATMENTS = build_model_table_query("FROM model_treatment")

# The two position columns match the stream's output only if all versions arrive in one micro-batch.
STREAMED_VERSIONS = build_model_table_query(
    f"SELECT * EXCLUDE (mentions) FROM ({version_positions_sql('model_version')})"
)

STREAMED_REFRESH_REPORT = build_model_query("""
    SELECT table_name, count(id) AS rows_loaded, count(*) FILTER (NOT deleted) AS rows_left
    FROM model_tables LEFT JOIN judged_keys USING (table_name) GROUP BY table_name""")

TREATMENTS_WITH_KEPT_FLAG = build_model_table_query(
    f"SELECT *, {CLEANSE_KEEP_PREDICATE} AS kept FROM model_treatment"
)

HOURLY_VOLUME = """
    SELECT date_trunc('hour', created_at) AS hour_start, count(*) AS n_delivered,
           count(DISTINCT a.id) AS n_assignments, count(DISTINCT a.id) FILTER (v.id IS NULL) AS n_unmatched
    FROM src_treatment a LEFT JOIN src_version v ON v.id = pv_id
    WHERE created_at IS NOT NULL GROUP BY ALL"""

LINK_VERSION_PAIRS = build_model_query("""
    SELECT id_link, id_version, tactic_id AS id_tactic, module_id AS id_module, min(modified_ts) AS first_link_ts
    FROM model_link JOIN src_version ON id = id_version GROUP BY ALL""")
