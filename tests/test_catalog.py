"""Test reading inputs from the Spark catalog and exposing the model as catalog views."""

import pytest

from tests.support.landing import day
from tests.support.results import collect_values
from tidemark import Warehouse, load
from tidemark.model import schema
from tidemark.model.entities import TREATMENTS
from tidemark.session import create_local_df
from tidemark.sinks.views import create_views
from tidemark.streaming.entities import stream_append_treatment
from tidemark.tables import columns


@pytest.fixture
def lake(spark):
    spark.sql("CREATE SCHEMA lake")
    yield "lake"
    spark.sql("DROP SCHEMA lake CASCADE")


def test_views_expose_only_current_warehouse_rows(spark_at_scale, lake, tmp_path):
    spark = spark_at_scale
    warehouse = Warehouse(spark_at_scale, str(tmp_path))
    for ids in ([1, 2, 3], [4]):
        df = create_local_df(
            spark,
            [(record_id, 7, 100, day(1)) for record_id in ids],
            schema.TREATMENT.schema,
        )
        warehouse.append(schema.TREATMENT, df.repartitionByRange(3, "id"))
    with warehouse.transaction() as txn:
        txn.delete_where(schema.TREATMENT, "id = 2")

    create_views(warehouse, lake, schema.MODEL_TABLES)
    assert collect_values(spark.table(f"{lake}.treatment"), "id") == [1, 3, 4]
    assert spark.table(f"{lake}.offer").dtypes == warehouse.read(schema.OFFER).dtypes
    assert spark.table(f"{lake}.offer").isEmpty()
