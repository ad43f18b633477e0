"""Schema definitions for the source, model and control tables."""

from tidemark.tables import (
    BOOLEAN,
    DATE,
    DOUBLE,
    LONG,
    TEXT,
    TIMESTAMP,
    TimestampedTable,
    Table,
    columns,
)

SRC_CAMPAIGN = TimestampedTable(
    "src_campaign",
    columns(
        id=LONG,
        name=TEXT,
        audience=TEXT,
        current_status=TEXT,
        planned_start_dt=TIMESTAMP,
        planned_end_dt=TIMESTAMP,
        actual_start_dt=TIMESTAMP,
        actual_end_dt=TIMESTAMP,
        created_dt=TIMESTAMP,
        update_dt=TIMESTAMP,
    ),
    created="created_dt",
    updated="update_dt",
    keeps_states=True,
)
SRC_TACTIC = TimestampedTable(
    "src_tactic",
    columns(
        id=LONG,
        campaign_id=LONG,
        name=TEXT,
        audience_criteria=TEXT,
        brand_name=TEXT,
        tactic_type=TEXT,
        planned_start_dt=TIMESTAMP,
        planned_end_dt=TIMESTAMP,
        actual_start_dt=TIMESTAMP,
        actual_end_dt=TIMESTAMP,
        created_dt=TIMESTAMP,
        update_dt=TIMESTAMP,
    ),
    created="created_dt",
    updated="update_dt",
)
SRC_VERSION = TimestampedTable(
    "src_version",
    columns(
        id=LONG,
        tactic_id=LONG,
        module_id=LONG,
        vehicle_placement_position_id=LONG,
        language=TEXT,
        audience_segment=TEXT,
        name=TEXT,
        start_date=DATE,
        end_date=DATE,
        actual_start_dt=TIMESTAMP,
        actual_end_dt=TIMESTAMP,
        created_dt=TIMESTAMP,
        update_dt=TIMESTAMP,
    ),
    created="created_dt",
    updated="update_dt",
)
SRC_OFFER = TimestampedTable(
    "src_offer",
    columns(
        id=LONG,
        name=TEXT,
        description=TEXT,
        offer_type=TEXT,
        value_amount=DOUBLE,
        value_amount_type_id=LONG,
        current_status=TEXT,
        actual_start_dt=TIMESTAMP,
        actual_end_dt=TIMESTAMP,
        created_dt=TIMESTAMP,
        update_dt=TIMESTAMP,
    ),
    created="created_dt",
    updated="update_dt",
    keeps_states=True,
)
SRC_LINK = TimestampedTable(
    "src_link",
    columns(
        id=LONG,
        tactic_id=LONG,
        module_id=LONG,
        original_url=TEXT,
        final_url=TEXT,
        linked_text=TEXT,
        bit_type_name=TEXT,
        outdated_flag=BOOLEAN,
        created_ts=TIMESTAMP,
    ),
    created="created_ts",
)
SRC_TREATMENT = TimestampedTable(
    "src_treatment",
    columns(id=LONG, treatment_id=LONG, pv_id=LONG, created_at=TIMESTAMP),
    created="created_at",
)

SRC_MODULE = Table("src_module", columns(id=LONG, content_group_id=LONG))
SRC_CONTENT_GROUP = Table("src_content_group", columns(id=LONG, offer_id=LONG))
SRC_SEGMENT_VERSION = Table(
    "src_segment_version", columns(placementversion_id=LONG, audiencesegment_id=LONG)
)

# Reference tables for layout positions, placement types and award units. Ids may overlap between them.
SRC_POSITION = Table(
    "src_position",
    columns(
        id=LONG,
        placement_type_row=LONG,
        placement_type_column=LONG,
        placement_type_id=LONG,
    ),
)
SRC_PLACEMENT_TYPE = Table(
    "src_placement_type", columns(id=LONG, placement_type_name=TEXT)
)
SRC_VALUE_TYPE = Table("src_value_type", columns(id=LONG, value_amount_type=TEXT))
REFERENCE_TABLES = (SRC_POSITION, SRC_PLACEMENT_TYPE, SRC_VALUE_TYPE)

# The reference tables combined under one id sequence. Used as the fallback for any that has no route of its own.
SRC_LOOKUP = Table(
    "src_lookup",
    columns(
        id=LONG,
        placement_type_row=LONG,
        placement_type_column=LONG,
        placement_type_id=LONG,
        placement_type_name=TEXT,
        value_amount_type=TEXT,
    ),
)

ALLOWED_CAMPAIGNS = Table("allowed_campaigns", columns(id_campaign=LONG))
UPDATE_LOG = Table(
    "update_log",
    columns(
        table_name=TEXT,
        ingest_start_ts=TIMESTAMP,
        ingest_end_ts=TIMESTAMP,
        load_type=TEXT,
        row_count=LONG,
        ids=TEXT,
    ),
)

# One row per id for each load, with no limit on the number of ids.
UPDATE_LOG_IDS = Table(
    "update_log_ids",
    columns(table_name=TEXT, ingest_start_ts=TIMESTAMP, id=LONG, mentions=LONG),
)

# Start time of each streaming run that processed every file. Advances the watermark like a batch load's start time.
CAUGHT_UP = Table("caught_up", columns(table_name=TEXT, ingest_start_ts=TIMESTAMP))

# Keyed tables track the source row's update_dt as ``revision``, so that streaming and lookback loads can detect
# stale records. Versions also track ``mentions``, because the audit log lists a version once per segment.
CAMPAIGN = Table(
    "campaign",
    columns(
        id_campaign=LONG,
        campaign_name=TEXT,
        audience_desc=TEXT,
        primary_objective=TEXT,
        status=TEXT,
        planned_start_dte=TIMESTAMP,
        planned_end_dte=TIMESTAMP,
        actual_start_dte=TIMESTAMP,
        actual_end_dte=TIMESTAMP,
        modified_ts=TIMESTAMP,
    ),
    key="id_campaign",
    tracking=columns(revision=TIMESTAMP),
)
TACTIC = Table(
    "tactic",
    columns(
        id_tactic=LONG,
        id_campaign=LONG,
        audience_desc=TEXT,
        tactic_name=TEXT,
        tactic_objective=TEXT,
        tactic_start_dte=DATE,
        tactic_end_dte=DATE,
        tactic_status=TEXT,
        tactic_channel=TEXT,
        tactic_setup_type=TEXT,
        tactic_type=TEXT,
        tactic_publisher=TEXT,
        planned_start_dte=DATE,
        planned_end_dte=DATE,
        modified_ts=TIMESTAMP,
    ),
    key="id_tactic",
    tracking=columns(revision=TIMESTAMP),
)
VERSION = Table(
    "version",
    columns(
        id_version=LONG,
        id_tactic=LONG,
        id_content_group=LONG,
        id_offer=LONG,
        language_desc=TEXT,
        audience_segment_desc=TEXT,
        version_name=TEXT,
        planned_start_dte=DATE,
        planned_end_dte=DATE,
        actual_start_dte=TIMESTAMP,
        actual_end_dte=TIMESTAMP,
        position_row=LONG,
        position_column=LONG,
        placement_type=TEXT,
        modified_ts=TIMESTAMP,
    ),
    key="id_version",
    tracking=columns(revision=TIMESTAMP, mentions=LONG),
)
OFFER = Table(
    "offer",
    columns(
        id_offer=LONG,
        offer_name=TEXT,
        offer_type=TEXT,
        hurdle_value=TEXT,
        hurdle_type=TEXT,
        promo_code=TEXT,
        award_value=DOUBLE,
        award_type=TEXT,
        status=TEXT,
        offer_start_dte=DATE,
        offer_end_dte=DATE,
        modified_ts=TIMESTAMP,
    ),
    key="id_offer",
    tracking=columns(revision=TIMESTAMP),
)
LINK = Table(
    "link",
    columns(
        id_link=LONG,
        id_version=LONG,
        domain=TEXT,
        base_url=TEXT,
        final_url=TEXT,
        cta_text=TEXT,
        link_type=TEXT,
        modified_ts=TIMESTAMP,
    ),
)
TREATMENT = Table(
    "treatment",
    columns(id=LONG, id_treatment=LONG, id_version=LONG, modified_ts=TIMESTAMP),
)

MODEL_TABLES = (CAMPAIGN, TACTIC, VERSION, OFFER, LINK, TREATMENT)

# Input tables grouped by the system that writes them. Treatments are assigned in the analytical system.
OPERATIONAL_INPUTS = (
    SRC_CAMPAIGN,
    SRC_TACTIC,
    SRC_VERSION,
    SRC_OFFER,
    SRC_LINK,
    SRC_MODULE,
    SRC_CONTENT_GROUP,
    SRC_SEGMENT_VERSION,
    SRC_LOOKUP,
)
ANALYTICAL_INPUTS = (SRC_TREATMENT, ALLOWED_CAMPAIGNS, UPDATE_LOG)
INPUT_TABLES = OPERATIONAL_INPUTS + ANALYTICAL_INPUTS
