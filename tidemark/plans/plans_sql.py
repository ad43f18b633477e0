"""Reference SQL for the expected output of this package's jobs, given an empty destination and default arguments."""

from tidemark.model.model_sql import (
    CATCH_UP_RUN_TS,
    WATERMARK_FLOOR,
    HISTORY_RUN_TS,
    NEXT_DAY_RUN_TS,
    CLEANSE_KEEP_PREDICATE,
    cleanse_flags_sql,
    build_model_table_query,
    build_model_query,
    version_positions_sql,
    valid_sets_sql,
    watermark,
)


def _scheduled_rows_sql(table_name: str) -> str:
    """Return a subquery for the rows read by each of the two default runs, tagged with ``run_no``."""
    first_run_sql = f"FROM {table_name}_rows WHERE held_from <= {HISTORY_RUN_TS} AND stamp > {WATERMARK_FLOOR}"
    return f"""(SELECT 1 AS run_no, * {first_run_sql}
                UNION ALL SELECT 2, * FROM {table_name}_rows
                          WHERE stamp > IF(EXISTS ({first_run_sql}), {HISTORY_RUN_TS}, {WATERMARK_FLOOR}))"""


def _upsert_result_sql(relation: str, key: str) -> str:
    return build_model_table_query(
        f"""
        SELECT * EXCLUDE (run_no) FROM {relation}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY run_no DESC, revision DESC NULLS LAST) = 1"""
    )


LOADED_CAMPAIGNS = _upsert_result_sql(_scheduled_rows_sql("campaign"), "id_campaign")
LOADED_TACTICS = _upsert_result_sql(_scheduled_rows_sql("tactic"), "id_tactic")
LOADED_OFFERS = _upsert_result_sql(_scheduled_rows_sql("offer"), "id_offer")
LOADED_VERSIONS = _upsert_result_sql(
    f"(SELECT * EXCLUDE (mentions) FROM ({version_positions_sql(_scheduled_rows_sql('version'), 'run_no')}))",
    "id_version",
)
LOADED_LINKS = build_model_table_query(
    f"SELECT * EXCLUDE (run_no) FROM {_scheduled_rows_sql('link')}"
)
LOADED_TREATMENTS = build_model_table_query(
    f"SELECT * EXCLUDE (run_no) FROM {_scheduled_rows_sql('treatment')}"
)

LINKS_BY_KEY = build_model_table_query("""
    SELECT * FROM model_link
    QUALIFY row_number() OVER (
        PARTITION BY id_link
        ORDER BY modified_ts DESC, id_version DESC, base_url DESC NULLS LAST, final_url DESC NULLS LAST,
                 cta_text DESC NULLS LAST, link_type DESC NULLS LAST) = 1""")

TREATMENTS_BY_KEY = build_model_table_query(
    """
    SELECT * FROM model_treatment
    QUALIFY id_treatment IS NULL
            OR row_number() OVER (PARTITION BY id_treatment ORDER BY modified_ts DESC, id DESC) = 1"""
)

VALID_ID_SETS = build_model_query("FROM valid_ids")

REMAINING_ROWS_PER_KEY = build_model_query(
    "SELECT table_name, key_id, count(*) AS n_rows FROM judged_keys WHERE NOT deleted GROUP BY ALL"
)

CLEANSED_TREATMENTS = build_model_table_query(
    f"FROM model_treatment WHERE {CLEANSE_KEEP_PREDICATE}"
)

REFRESH_REPORT = build_model_query("""
    SELECT table_name, IF(count(id) > 0, 'loaded', 'empty') AS status, count(id) AS rows_loaded,
           count(*) FILTER (deleted) AS rows_deleted, count(*) FILTER (NOT deleted) AS rows_left
    FROM model_tables LEFT JOIN judged_keys USING (table_name) GROUP BY table_name""")


def _stored_valid_sets_sql(relation: str) -> str:
    tactics_sql, versions_sql = (
        f"(FROM {relation} WHERE table_name = '{name}')"
        for name in ("tactic", "version")
    )
    return valid_sets_sql("allowed_campaigns", tactics_sql, versions_sql)


def _stored_cleanse_flags_sql(relation: str) -> str:
    return cleanse_flags_sql(relation, f"({_stored_valid_sets_sql(relation)})")


REPLAYED_REFRESHES = build_model_query(f"""
    WITH taken(run_no, table_name, key_id, id_campaign, id_tactic, id_version, id_offer) AS (
        SELECT DISTINCT run_no, 'campaign', id_campaign, NULL, NULL, NULL, NULL FROM {_scheduled_rows_sql("campaign")}
        UNION ALL SELECT run_no, 'tactic', id_tactic, id_campaign, id_tactic, NULL, NULL
                  FROM {_scheduled_rows_sql("tactic")}
        UNION ALL SELECT run_no, 'version', id_version, NULL, id_tactic, id_version, id_offer
                  FROM {_scheduled_rows_sql("version")}
        UNION ALL SELECT DISTINCT run_no, 'offer', id_offer, NULL, NULL, NULL, NULL FROM {_scheduled_rows_sql("offer")}
        UNION ALL SELECT run_no, 'link', id_version, NULL, NULL, NULL, NULL FROM {_scheduled_rows_sql("link")}
        UNION ALL SELECT run_no, 'treatment', id_version, NULL, NULL, NULL, NULL FROM {_scheduled_rows_sql("treatment")}
    ),
    first_load AS (FROM taken WHERE run_no = 1),
    first_cleanse AS ({_stored_cleanse_flags_sql("first_load")}),
    carried AS (SELECT * EXCLUDE (skipped, deleted) FROM first_cleanse WHERE NOT deleted),
    upserts AS (FROM taken WHERE run_no = 2 AND table_name NOT IN ('link', 'treatment')),
    second_load AS (FROM carried ANTI JOIN upserts USING (table_name, key_id) UNION ALL FROM taken WHERE run_no = 2),
    second_cleanse AS ({_stored_cleanse_flags_sql("second_load")}),
    events(run_no, table_name, event) AS (
        SELECT unnest([1, 2]), table_name, 'none' FROM model_tables
        UNION ALL SELECT run_no, table_name, 'taken' FROM taken
        UNION ALL SELECT 2, table_name, 'updated' FROM carried SEMI JOIN upserts USING (table_name, key_id)
        UNION ALL SELECT 1, table_name, IF(deleted, 'deleted', 'left') FROM first_cleanse
        UNION ALL SELECT 2, table_name, IF(deleted, 'deleted', 'left') FROM second_cleanse
    )
    SELECT run_no, table_name,
           count(*) FILTER (event = 'taken') - count(*) FILTER (event = 'updated') AS rows_inserted,
           count(*) FILTER (event = 'updated') AS rows_updated,
           count(*) FILTER (event = 'deleted') AS rows_deleted,
           count(*) FILTER (event = 'left') AS rows_left
    FROM events GROUP BY run_no, table_name""")

RERUN_REPORT = build_model_query(
    f"""
    SELECT table_name, rows_first,
           rows_first + IF(table_name IN ('link', 'treatment'), again, 0) AS rows_second,
           (rows_first > 0)::BIGINT + (again > 0)::BIGINT AS log_rows,
           CASE WHEN again > 0 THEN {NEXT_DAY_RUN_TS} WHEN rows_first > 0 THEN {CATCH_UP_RUN_TS}
                ELSE {WATERMARK_FLOOR} END AS watermark
    FROM (SELECT table_name, count(id) AS rows_first, count(*) FILTER (stamp > {CATCH_UP_RUN_TS}) AS again
          FROM model_tables LEFT JOIN model_keys USING (table_name) GROUP BY table_name)"""
)

# The dry run also logs an end time, which is omitted here because it depends on the run's duration.
NEXT_AUDIT_ROWS_WITHOUT_END = build_model_query(f"""
    SELECT table_name, {CATCH_UP_RUN_TS} AS ingest_start_ts, 'upsert' AS load_type, count(*) AS row_count,
           IF(count(*) > 100000, NULL, string_agg(id, ', ' ORDER BY id)) AS ids
    FROM (SELECT table_name, id, unnest(range(mentions))
          FROM loadable JOIN watermarks USING (table_name) WHERE stamp > watermark)
    GROUP BY table_name""")

REBUILT_VERSIONS = build_model_table_query(
    f"SELECT * EXCLUDE (mentions) FROM ({version_positions_sql('model_version')}) WHERE {CLEANSE_KEEP_PREDICATE}"
)

MONTHLY_VERSIONS = build_model_query(f"""
    WITH windows(window_end) AS (FROM generate_series(TIMESTAMP '2024-02-01', {CATCH_UP_RUN_TS}, INTERVAL 1 MONTH)),
    taken AS (FROM version_rows JOIN windows ON stamp > window_end - INTERVAL 1 MONTH AND stamp <= window_end)
    SELECT id_version, id_tactic, window_end::DATE AS window_end, position_row, position_column, modified_ts
    FROM ({version_positions_sql("taken", "window_end")})""")

MISSED_LINK_PAIRS = build_model_table_query(
    f"""
    FROM model_link
    WHERE stamp <= {watermark("link")}
      AND id_version IN (SELECT id FROM src_version WHERE created_dt > {watermark("link")})"""
)

LINKS_NOT_OUTDATED = "SELECT * FROM src_link WHERE outdated_flag IS NOT TRUE"

UNLOADABLE_ROWS = build_model_query(f"""
    WITH faults(table_name, id, stamp, fault) AS (
        SELECT table_name, id, stamp, NULL FROM stamped WHERE table_name NOT IN ('version', 'link')
        UNION ALL
        SELECT 'version', id, coalesce(update_dt, created_dt),
               CASE WHEN tactic_id IS NULL THEN 'no_tactic'
                    WHEN tactic_id BETWEEN 1259 AND 1286 THEN 'excluded_tactic' END
        FROM src_version
        UNION ALL
        SELECT 'link', id, created_ts,
               CASE WHEN outdated_flag THEN 'outdated' WHEN outdated_flag IS NULL THEN 'flag_unknown'
                    WHEN NOT EXISTS (FROM src_version v
                                     WHERE v.tactic_id = k.tactic_id AND v.module_id = k.module_id)
                    THEN 'no_version' END
        FROM src_link k
    )
    SELECT table_name, id,
           CASE WHEN stamp IS NULL THEN 'no_stamp' WHEN stamp <= {WATERMARK_FLOOR} THEN 'too_old' ELSE fault END AS reason,
           count(*) AS n_rows
    FROM faults WHERE reason IS NOT NULL GROUP BY ALL""")


def _table_keys_sql(table_name: str, relation: str) -> str:
    """Return a query for the key columns used to upsert, join and cleanse the rows of a model table."""
    key_columns_by_table = {
        "campaign": "DISTINCT id_campaign, NULL, NULL, NULL, NULL",
        "tactic": "id_tactic, id_campaign, id_tactic, NULL, NULL",
        "version": "id_version, NULL, id_tactic, id_version, id_offer",
        "offer": "DISTINCT id_offer, NULL, NULL, NULL, NULL",
    }
    return f"SELECT {key_columns_by_table.get(table_name, 'id_version, NULL, NULL, NULL, NULL')}, '{table_name}' FROM {relation}"


_KEY_COLUMNS = "key_id, id_campaign, id_tactic, id_version, id_offer, table_name"
_EXPORTED = ("tactic", "version", "link", "treatment")
_REBUILT = ("campaign", "offer")
_MIGRATED_KEY_QUERIES = [
    *(_table_keys_sql(name, f"stored_{name}") for name in _EXPORTED),
    *(
        _table_keys_sql(
            name,
            f"{name}_rows WHERE stamp > {WATERMARK_FLOOR} AND stamp <= {watermark(name)}",
        )
        for name in _REBUILT
    ),
]
_NEXT_LOAD_KEY_QUERIES = [
    _table_keys_sql(name, f"{name}_rows WHERE stamp > {watermark(name)}")
    for name in (*_EXPORTED, *_REBUILT)
]

MIGRATION_REPORT = build_model_query(f"""
    WITH adopted({_KEY_COLUMNS}) AS ({" UNION ALL ".join(_MIGRATED_KEY_QUERIES)}),
    taken({_KEY_COLUMNS}) AS ({" UNION ALL ".join(_NEXT_LOAD_KEY_QUERIES)}),
    overwritten AS (
        FROM adopted SEMI JOIN taken USING (table_name, key_id) WHERE table_name NOT IN ('link', 'treatment')
    ),
    refreshed AS ((FROM adopted EXCEPT ALL FROM overwritten) UNION ALL FROM taken),
    events(table_name, event) AS (
        SELECT table_name, 'taken' FROM taken UNION ALL SELECT table_name, 'updated' FROM overwritten
        UNION ALL SELECT table_name, IF(deleted, 'deleted', 'left') FROM ({_stored_cleanse_flags_sql("refreshed")})
    ),
    decisive AS (SELECT set_name FROM ({_stored_valid_sets_sql("refreshed")}) GROUP BY ALL HAVING count(id) = count(*))
    SELECT table_name, watermark AS old_watermark,
           IF(bool_or(event = 'taken'), greatest(watermark, {CATCH_UP_RUN_TS}), watermark) AS new_watermark,
           count(*) FILTER (event = 'updated') AS rows_updated,
           count(*) FILTER (event = 'taken') - rows_updated AS rows_inserted,
           count(*) FILTER (event = 'deleted') AS rows_deleted, count(*) FILTER (event = 'left') AS rows_left,
           IF(set_name IN (FROM decisive), 'cleansed', 'skipped') AS cleanse_status
    FROM model_tables JOIN watermarks USING (table_name) LEFT JOIN events USING (table_name)
    GROUP BY table_name, set_name, watermark""")
