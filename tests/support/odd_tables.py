"""Generate small synthetic inputs covering the edge cases that the sources are allowed to contain.

Values are drawn from small pools, so ties, duplicates, nulls, dangling foreign keys and boundary timestamps are common.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from random import Random

from tests.support.landing import EXPORTED_MODEL, Landing
from tidemark.model import schema
from tidemark.tables import BOOLEAN, DATE, DOUBLE, TEXT, TIMESTAMP, Table

TICK = timedelta(microseconds=1)
BOUNDARIES = [
    datetime(2000, 1, 1),
    datetime(2024, 2, 1),
    datetime(2025, 1, 1),
    datetime(2025, 4, 1),
]
LOAD_STARTS = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 10, 9),
    datetime(2024, 9, 30),
    datetime(2025, 1, 15, 6),
]
TIMES = [
    *[
        boundary + offset * TICK
        for boundary in (*BOUNDARIES, LOAD_STARTS[-1])
        for offset in (-1, 0, 1)
    ],
    *[
        datetime(2024, 1, 1) + timedelta(days=days, hours=days)
        for days in range(0, 460, 23)
    ],
    datetime(1970, 1, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 11, 3, 1, 30),
    datetime(2025, 1, 12, 23, 59, 59, 999999),
    datetime(2099, 12, 31),
]
TEXTS = [
    "",
    " ",
    "live",
    "Live",
    " live ",
    "paused",
    'it\'s "new",\nreally',
    "Zürich",
    "Ａ",
    "😀",
    "x" * 12_000,
]
ADDRESSES = [
    "https://Shop.Example.com:8443/a?b#c",
    "shop.example.com/a",
    " //example.org ",
    "/offers/1",
    "{{link}}",
    "",
    "mailto:team@example.com",
    "HTTP://example.com?x=/y",
    "localhost:80",
    "example.com:",
    "a.b:1:2",
    "h2://a.b/c",
    "https://bücher.example/",
    "example.com\n",
    "https://user@example.com/",
    ".",
    "https:////a.b",
    "\texample.com",
]
MALFORMED_ID_TOKENS = [
    "",
    " ",
    "...",
    "1.0",
    "+3",
    "1 2",
    "\t4",
    "0x5",
    "٣",
    "-",
    "007",
    "-3",
    "9223372036854775808",
]
FINITE_AMOUNTS = [0.0, 2.5, -10.0, 1e15]
AMOUNTS = [*FINITE_AMOUNTS, float("nan"), float("inf")]

CAMPAIGNS = [-3, 0, *range(1, 11), 2**63 - 1]
TACTICS = [-3, *range(1, 21), 1258, 1259, 1286, 1287]
VERSIONS = [-(2**63), -3, *range(1, 120), 2**62 + 1, 2**62 + 2]
SMALL_IDS = list(range(1, 9))
OFFERS = list(range(1, 13))
DANGLING_ID = 999

KEY_VALUES = {
    "campaign_id": CAMPAIGNS,
    "id_campaign": CAMPAIGNS,
    "tactic_id": TACTICS,
    "module_id": SMALL_IDS,
    "content_group_id": SMALL_IDS,
    "offer_id": OFFERS,
    "pv_id": [*VERSIONS, *[7] * 50],
    "treatment_id": list(range(25)),
    "vehicle_placement_position_id": SMALL_IDS,
    "value_amount_type_id": [1, 2],
    "placement_type_id": SMALL_IDS,
    "placement_type_row": [-1, 1, 2],
    "placement_type_column": [1, 2, 3],
    "id_tactic": TACTICS,
    "id_version": VERSIONS,
    "id_offer": OFFERS,
    **dict.fromkeys(
        ["id_content_group", "id_treatment", "position_row", "position_column"],
        SMALL_IDS,
    ),
}


def populate_edge_case_rows(
    landing: Landing, seed: int, amounts: list[float] = AMOUNTS
) -> None:
    """Write edge-case rows to every input table. The rows are deterministic for a given seed."""
    random = Random(seed)
    values_by_type = {
        TEXT: TEXTS,
        TIMESTAMP: TIMES,
        DATE: [date(1970, 1, 1), date(2024, 2, 29), date(2099, 12, 31)],
        DOUBLE: amounts,
        BOOLEAN: [False, False, False, True],
    }

    def make_row(table: Table, **overrides) -> dict:
        def get_value_pool(column) -> list:
            if column.name in KEY_VALUES:
                return [*KEY_VALUES[column.name], DANGLING_ID]
            return (
                ADDRESSES
                if column.name == "original_url"
                else values_by_type[column.dataType]
            )

        random_columns = [
            column
            for column in table.schema
            if column.name not in overrides and random.random() > 0.12
        ]
        return {
            column.name: random.choice(get_value_pool(column))
            for column in random_columns
        } | overrides

    def make_history_rows(table: Table, ids: list[int]) -> list[dict]:
        updates = [
            (record_id, updated_at)
            for record_id in ids
            for updated_at in [None, *random.sample(TIMES, 5)]
        ]
        return [
            make_row(table, id=record_id, update_dt=updated_at)
            for record_id, updated_at in updates
            if random.random() < 0.6
        ]

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + random.choices(rows, k=len(rows) // 4)
        return random.sample(rows, len(rows))

    def make_log_entry(table_name: str, start: datetime) -> dict:
        id_tokens = [
            *map(str, random.choices(range(1, 160), k=40)),
            *random.sample(MALFORMED_ID_TOKENS, random.choice([0, 4])),
        ]
        return {
            "table_name": table_name,
            "ingest_start_ts": start,
            "ingest_end_ts": start
            + timedelta(seconds=random.choice([-1, 0, 0.25, 61.000001, 4000])),
            "load_type": "upsert",
            "row_count": random.choice([0, 40, 40, 1000]),
            "ids": random.choice(
                [None, "", *[", ".join(random.sample(id_tokens, len(id_tokens)))] * 6]
            ),
        }

    for table, ids in [
        (schema.SRC_TACTIC, TACTICS),
        (schema.SRC_VERSION, VERSIONS),
        (schema.SRC_MODULE, SMALL_IDS),
        (schema.SRC_CONTENT_GROUP, SMALL_IDS),
        (schema.SRC_LOOKUP, SMALL_IDS),
    ]:
        landing.deliver(
            table,
            *[
                make_row(table, id=record_id)
                for record_id in random.sample(ids, len(ids))
            ],
        )
    pairs = random.sample(
        [
            (version, segment)
            for version in [*VERSIONS, DANGLING_ID]
            for segment in (0, 1, 2, 3)
        ],
        150,
    )
    landing.deliver(
        schema.SRC_SEGMENT_VERSION,
        *[dict(zip(schema.SRC_SEGMENT_VERSION.names, pair)) for pair in pairs],
    )
    logged_table_names = [
        *[table.name for table in schema.MODEL_TABLES],
        "Link",
        "offer ",
    ]
    for table, rows in [
        (schema.SRC_CAMPAIGN, make_history_rows(schema.SRC_CAMPAIGN, CAMPAIGNS)),
        (schema.SRC_OFFER, make_history_rows(schema.SRC_OFFER, OFFERS)),
        (
            schema.SRC_LINK,
            [
                make_row(schema.SRC_LINK, id=random.randrange(1, 100))
                for _ in range(150)
            ],
        ),
        (
            schema.SRC_TREATMENT,
            [
                make_row(schema.SRC_TREATMENT, id=record_id)
                for record_id in range(-3, 150)
            ],
        ),
        (
            schema.ALLOWED_CAMPAIGNS,
            [make_row(schema.ALLOWED_CAMPAIGNS) for _ in range(12)],
        ),
        (
            schema.UPDATE_LOG,
            [
                make_log_entry(name, start)
                for name in logged_table_names
                for start in random.choices(LOAD_STARTS, k=5)
            ],
        ),
    ]:
        landing.deliver(table, *add_duplicates(rows))
    for table, ids in zip(
        EXPORTED_MODEL, [TACTICS, VERSIONS, range(1, 100), range(100)], strict=True
    ):
        rows = [
            make_row(table, **{table.names[0]: record_id})
            for record_id in [*ids[::2], DANGLING_ID]
        ]
        landing.deliver(
            table, *(rows if ids in (TACTICS, VERSIONS) else add_duplicates(rows))
        )
