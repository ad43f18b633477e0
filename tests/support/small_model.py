"""Seed data for a model small enough to compute expected results by hand."""

from tests.support.landing import Landing, day
from tests.support.results import collect_values
from tidemark.model import schema
from tidemark.model.entities import ENTITIES
from tidemark.session import map_concurrently
from tidemark.sinks.destination import Destination

FIRST_CAMPAIGN_IDS = {
    "campaign": [1],
    "tactic": [10],
    "version": [100],
    "offer": [51],
    "link": [61],
    "treatment": [71],
}
BOTH_CAMPAIGNS_IDS = {
    "campaign": [1, 2],
    "tactic": [10, 20],
    "version": [100, 200],
    "offer": [51, 52],
    "link": [61, 62],
    "treatment": [71, 72],
}


def seed_two_campaigns(landing: Landing) -> None:
    """Seed campaigns 1 and 2 with one row each per table, all created on day 1. Only campaign 1 is on the allowlist."""
    created_at = day(1)

    def make_campaign_rows(n: int) -> list[tuple]:
        slot_key = {"tactic_id": 10 * n, "module_id": n}
        return [
            (schema.SRC_CAMPAIGN, {"id": n, "created_dt": created_at}),
            (
                schema.SRC_TACTIC,
                {"id": 10 * n, "campaign_id": n, "created_dt": created_at},
            ),
            (schema.SRC_VERSION, {"id": 100 * n, **slot_key, "created_dt": created_at}),
            (schema.SRC_MODULE, {"id": n, "content_group_id": n}),
            (schema.SRC_CONTENT_GROUP, {"id": n, "offer_id": 50 + n}),
            (schema.SRC_OFFER, {"id": 50 + n, "created_dt": created_at}),
            (
                schema.SRC_LINK,
                {
                    "id": 60 + n,
                    **slot_key,
                    "outdated_flag": False,
                    "created_ts": created_at,
                },
            ),
            (
                schema.SRC_TREATMENT,
                {
                    "id": 70 + n,
                    "treatment_id": 7,
                    "pv_id": 100 * n,
                    "created_at": created_at,
                },
            ),
        ]

    for (table, first_row), (_, second_row) in zip(
        make_campaign_rows(1), make_campaign_rows(2), strict=True
    ):
        landing.deliver(table, first_row, second_row)
    landing.deliver(schema.ALLOWED_CAMPAIGNS, {"id_campaign": 1})


def collect_stored_ids(destination: Destination) -> dict[str, list[int]]:
    """Return the source id of every stored row, keyed by table name."""

    def collect_entity_ids(entity):
        return entity.name, collect_values(
            destination.read(entity.target), entity.identity[0]
        )

    return dict(map_concurrently(destination.spark, collect_entity_ids, ENTITIES))


def seed_skewed_slots(landing: Landing, versions: int, links: int) -> None:
    """Add the given number of versions and links to each campaign's only slot. Ids alternate between the two campaigns."""

    def make_key_columns(index: int) -> dict:
        campaign_id = index % 2 + 1
        return {
            "id": 1000 + index,
            "tactic_id": 10 * campaign_id,
            "module_id": campaign_id,
        }

    landing.deliver(
        schema.SRC_VERSION,
        *[{**make_key_columns(n), "created_dt": day(1)} for n in range(2 * versions)]
    )
    active_link_fields = {"outdated_flag": False, "created_ts": day(1)}
    landing.deliver(
        schema.SRC_LINK,
        *[{**make_key_columns(n), **active_link_fields} for n in range(2 * links)]
    )
