"""DuckDB SQL reference implementation of the model under the default rules, shared by the other ``*_sql`` modules.

The SQL computes each result independently on a single machine, and the tests compare the Spark jobs against
it. It reads each input table from a view of the same name.
"""

WATERMARK_FLOOR = "TIMESTAMP '2000-01-01'"
HISTORY_RUN_TS = "TIMESTAMP '2025-01-01'"
CATCH_UP_RUN_TS = "TIMESTAMP '2025-04-01'"
NEXT_DAY_RUN_TS = "TIMESTAMP '2025-04-02'"

# Every <table>_rows CTE has these columns in addition to the model table's: the row's change timestamp, the
# time it first appeared in the source, and its update timestamp.
HELPER_COLUMNS = "stamp, held_from, revision"


def watermark(table_name: str) -> str:
    """Return a scalar subquery for the table's watermark."""
    return f"(SELECT watermark FROM watermarks WHERE table_name = '{table_name}')"


def latest_per_key_sql(from_clause: str, key: str) -> str:
    """Return SQL that selects the latest revision per key. ``from_clause`` is the text that follows FROM."""
    return f"""SELECT * FROM {from_clause}
               QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY revision DESC NULLS LAST) = 1"""


def segment_positions_sql(versions: str, batch_expr: str = "true") -> str:
    """Return SQL that expands ``version_rows`` to one row per segment, ranked within ``batch_expr`` and segment."""

    def build_position_expr(axis: str) -> str:
        order_by = f"p.placement_type_{axis} NULLS LAST, id_version"
        return f"row_number() OVER (PARTITION BY {batch_expr}, audiencesegment_id ORDER BY {order_by}) AS position_{axis}"

    return f"""SELECT v.*, audiencesegment_id, {build_position_expr("row")}, {build_position_expr("column")}
               FROM (SELECT * FROM {versions}) v
               LEFT JOIN (SELECT DISTINCT * FROM src_segment_version) ON placementversion_id = id_version
               LEFT JOIN src_lookup p ON p.id = position_id"""


def version_positions_sql(versions: str, batch_expr: str = "true") -> str:
    """Return SQL for each version with its max (row, column) position and its segment count as ``mentions``."""
    return f"""SELECT * EXCLUDE (audiencesegment_id, position_id, module_id),
                      count(*) OVER (PARTITION BY {batch_expr}, id_version) AS mentions
               FROM ({segment_positions_sql(versions, batch_expr)})
               QUALIFY row_number() OVER (PARTITION BY {batch_expr}, id_version
                                          ORDER BY position_row DESC, position_column DESC) = 1"""


def valid_sets_sql(
    allowlist: str, tactics: str = "model_tactic", versions: str = "model_version"
) -> str:
    """Return SQL for the ``set_name`` and ``id`` of allowlisted campaigns and their tactics, versions and offers."""
    tactic_ids = f"SELECT id_tactic FROM {tactics} WHERE id_campaign IN (SELECT id_campaign FROM {allowlist})"
    return f"""SELECT 'campaign' AS set_name, id_campaign AS id FROM {allowlist}
               UNION SELECT 'tactic', id_tactic FROM ({tactic_ids})
               UNION SELECT 'version', id_version FROM {versions} WHERE id_tactic IN ({tactic_ids})
               UNION SELECT 'offer', id_offer FROM {versions}
                     WHERE id_tactic IN ({tactic_ids}) AND id_offer IS NOT NULL"""


def cleanse_flags_sql(keys: str, valid_ids: str) -> str:
    """Return SQL that adds the cleanse flags ``skipped`` and ``deleted`` to rows with ``table_name`` and ``key_id``."""
    return f"""SELECT k.*, s.set_name IS NULL AS skipped,
                      s.set_name IS NOT NULL AND key_id IS NOT NULL AND v.id IS NULL AS deleted
               FROM {keys} k
               JOIN model_tables t USING (table_name)
               LEFT JOIN (SELECT set_name FROM {valid_ids} GROUP BY ALL HAVING count(id) = count(*)) s
                      ON s.set_name = t.set_name
               LEFT JOIN {valid_ids} v ON v.set_name = t.set_name AND v.id = key_id"""


MODEL_CTES = f"""
model_tables(table_name, set_name) AS (
    VALUES ('campaign', 'campaign'), ('tactic', 'tactic'), ('version', 'version'), ('offer', 'offer'),
           ('link', 'version'), ('treatment', 'version')
),
watermarks AS (
    SELECT table_name, coalesce(max(ingest_start_ts), {WATERMARK_FLOOR}) AS watermark, count(ingest_start_ts) AS log_rows
    FROM model_tables LEFT JOIN update_log USING (table_name) GROUP BY table_name
),
log_entries AS (SELECT *, count(*) AS n_copies FROM update_log GROUP BY ALL),
log_lists AS (
    SELECT * EXCLUDE (ids),
           [try_cast(piece AS BIGINT) FOR piece IN string_split(coalesce(ids, ''), ',')
            IF regexp_full_match(piece, ' *-?[0-9]+ *') AND try_cast(piece AS BIGINT) IS NOT NULL] AS ids
    FROM log_entries
),
listed AS (SELECT table_name, ingest_start_ts, ingest_end_ts, unnest(ids) AS id FROM log_lists),
stamped(table_name, id, stamp, created) AS (
    SELECT 'campaign', id, coalesce(update_dt, created_dt), created_dt FROM src_campaign
    UNION ALL SELECT 'tactic', id, coalesce(update_dt, created_dt), created_dt FROM src_tactic
    UNION ALL SELECT 'version', id, coalesce(update_dt, created_dt), created_dt FROM src_version
    UNION ALL SELECT 'offer', id, coalesce(update_dt, created_dt), created_dt FROM src_offer
    UNION ALL SELECT 'link', id, created_ts, created_ts FROM src_link
    UNION ALL SELECT 'treatment', id, created_at, created_at FROM src_treatment
),
campaign_rows(id_campaign, campaign_name, audience_desc, primary_objective, status, planned_start_dte,
              planned_end_dte, actual_start_dte, actual_end_dte, modified_ts, {HELPER_COLUMNS}) AS (
    SELECT id, name, audience, '', current_status, planned_start_dt, planned_end_dt, actual_start_dt,
           actual_end_dt, changed, changed, changed, update_dt
    FROM (SELECT DISTINCT *, coalesce(update_dt, created_dt) AS changed FROM src_campaign)
),
tactic_rows(id_tactic, id_campaign, audience_desc, tactic_name, tactic_objective, tactic_start_dte,
            tactic_end_dte, tactic_status, tactic_channel, tactic_setup_type, tactic_type, tactic_publisher,
            planned_start_dte, planned_end_dte, modified_ts, {HELPER_COLUMNS}) AS (
    SELECT id, campaign_id, coalesce(audience_criteria, 'Members with upcoming arrivals at the ' || brand_name),
           name, '', actual_start_dt::DATE, actual_end_dt::DATE, 'In-Market', tactic_type, 'Batch', 'Marketing',
           'PCM', planned_start_dt::DATE, planned_end_dt::DATE, update_dt,
           coalesce(update_dt, created_dt), created_dt, update_dt
    FROM src_tactic
),
version_rows(id_version, id_tactic, id_content_group, id_offer, language_desc, audience_segment_desc,
             version_name, planned_start_dte, planned_end_dte, actual_start_dte, actual_end_dte,
             placement_type, modified_ts, position_id, module_id, {HELPER_COLUMNS}) AS (
    SELECT v.id, tactic_id, g.id, offer_id, coalesce(language, 'English Global Default'), audience_segment,
           name, start_date, end_date, actual_start_dt, actual_end_dt, t.placement_type_name, changed,
           vehicle_placement_position_id, module_id, changed, created_dt, update_dt
    FROM (SELECT *, coalesce(update_dt, created_dt) AS changed FROM src_version) v
    LEFT JOIN (src_module m JOIN src_content_group g ON g.id = content_group_id) ON m.id = module_id
    LEFT JOIN (src_lookup p JOIN src_lookup t ON t.id = p.placement_type_id)
           ON p.id = vehicle_placement_position_id
    WHERE tactic_id NOT BETWEEN 1259 AND 1286
),
offer_rows(id_offer, offer_name, offer_type, hurdle_value, hurdle_type, promo_code, award_value, award_type,
           status, offer_start_dte, offer_end_dte, modified_ts, {HELPER_COLUMNS}) AS (
    SELECT s.id, name || '-' || description, offer_type, '', '', '', value_amount, u.value_amount_type,
           current_status, actual_start_dt::DATE, actual_end_dt::DATE, changed, changed, changed, update_dt
    FROM (SELECT DISTINCT *, coalesce(update_dt, created_dt) AS changed FROM src_offer) s
    LEFT JOIN src_lookup u ON u.id = value_amount_type_id
),
link_rows(id_link, id_version, domain, base_url, final_url, cta_text, link_type, modified_ts, {HELPER_COLUMNS}) AS (
    SELECT DISTINCT src_link.id, src_version.id, regexp_extract(original_url, '^[^/]*'), original_url, final_url,
           linked_text, bit_type_name, created_ts, created_ts, created_ts, NULL
    FROM src_link JOIN src_version USING (tactic_id, module_id)
    WHERE NOT outdated_flag
),
treatment_rows(id, id_treatment, id_version, modified_ts, {HELPER_COLUMNS}) AS (
    SELECT DISTINCT *, created_at, created_at, NULL FROM src_treatment
),
model_campaign AS ({latest_per_key_sql(f"campaign_rows WHERE stamp > {WATERMARK_FLOOR}", "id_campaign")}),
model_tactic AS (SELECT * FROM tactic_rows WHERE stamp > {WATERMARK_FLOOR}),
model_version AS (SELECT * FROM version_rows WHERE stamp > {WATERMARK_FLOOR}),
model_offer AS ({latest_per_key_sql(f"offer_rows WHERE stamp > {WATERMARK_FLOOR}", "id_offer")}),
model_link AS (SELECT * FROM link_rows WHERE stamp > {WATERMARK_FLOOR}),
model_treatment AS (SELECT * FROM treatment_rows WHERE stamp > {WATERMARK_FLOOR}),
-- One row per row that a load could write: its source id, the key that the cleanse judges it by, the
-- latest stamp that gets it loaded, and how often the log lists it.
loadable(table_name, id, key_id, stamp, mentions) AS (
    SELECT 'campaign', id_campaign, id_campaign, max(stamp), 1 FROM campaign_rows GROUP BY id_campaign
    UNION ALL SELECT 'tactic', id_tactic, id_tactic, stamp, 1 FROM tactic_rows
    UNION ALL SELECT 'version', id_version, id_version, stamp, count(*)
              FROM version_rows LEFT JOIN src_segment_version ON placementversion_id = id_version GROUP BY ALL
    UNION ALL SELECT 'offer', id_offer, id_offer, max(stamp), 1 FROM offer_rows GROUP BY id_offer
    UNION ALL SELECT 'link', id_link, id_version, stamp, 1 FROM link_rows
    UNION ALL SELECT 'treatment', id, id_version, stamp, 1 FROM treatment_rows
),
model_keys AS (SELECT * FROM loadable WHERE stamp > {WATERMARK_FLOOR}),
valid_ids AS ({valid_sets_sql("allowed_campaigns")}),
judged_keys AS ({cleanse_flags_sql("model_keys", "valid_ids")}),
valid_tactic AS (SELECT * FROM model_tactic SEMI JOIN allowed_campaigns USING (id_campaign)),
valid_version AS (SELECT v.*, id_campaign, tactic_channel FROM model_version v JOIN valid_tactic USING (id_tactic))
"""

# True for link and treatment rows that the cleanse retains.
CLEANSE_KEEP_PREDICATE = """(id_version IS NULL OR id_version IN (SELECT id_version FROM valid_version)
               OR NOT EXISTS (FROM valid_version))"""


def build_model_query(query: str) -> str:
    """Wrap ``query`` in a complete statement so that it can reference the CTEs in ``MODEL_CTES``."""
    return f"WITH {MODEL_CTES} SELECT * FROM ({query})"


def build_model_table_query(query: str) -> str:
    """Wrap a query for model rows in a complete statement that drops the helper columns."""
    return build_model_query(f"SELECT * EXCLUDE ({HELPER_COLUMNS}) FROM ({query})")
