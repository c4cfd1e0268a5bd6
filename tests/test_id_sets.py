"""Tests for IdSet and its use in row classification. The invalid values are synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderlake.operators import id_sets
from orderlake.operators.id_sets import IdSet
from orderlake.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from orderlake.shop import open_shop
from orderlake.sources.scratch import Scratch
from tests.helpers import create_df, collect_as_dict, collect_rows

BOUNDARY_IDS = [
    -(2**63),
    -2049,
    -2048,
    -65,
    -64,
    -1,
    0,
    1,
    63,
    64,
    2047,
    2048,
    2**40,
    2**63 - 1,
    None,
]


@pytest.fixture(params=["broadcast", "shuffled"])
def scratch(request, spark, monkeypatch):
    if request.param == "shuffled":
        monkeypatch.setattr(id_sets, "MAX_BROADCAST_BLOCKS", 0)
    with Scratch(spark) as scratch_space:
        yield scratch_space


@pytest.fixture(scope="module")
def shop(spark, awkward):
    return open_shop(spark, awkward).keeping(CUSTOMERS, PRODUCTS, ORDERS)


def create_ids_df(spark, ids):
    return create_df(spark, list(enumerate(ids)), "row_no", "id")


@pytest.mark.parametrize("members", [BOUNDARY_IDS[::2], BOUNDARY_IDS[1::2]])
def test_membership_is_exact(spark, scratch, members):
    id_set = IdSet.of(create_ids_df(spark, members * 2), F.col("id"), scratch)
    df = create_ids_df(spark, BOUNDARY_IDS)
    flagged_df = id_set.marker(df, F.col("id"), scratch)(df, "known")
    assert collect_as_dict(flagged_df, "id", "known") == {
        n: n is not None and n in members for n in BOUNDARY_IDS
    }


def test_duplicate_id_detection_has_no_false_negatives(spark, scratch):
    ids = [-1, -1, -2, 5, 5, 5, 70, 70, 70, 70, 200, 201, None, None]
    df = create_ids_df(spark, ids)
    non_duplicate_df = IdSet.possibly_repeated(df, F.col("id"), scratch).without(
        df, F.col("id")
    )
    assert collect_rows(non_duplicate_df, "id") == Counter(
        [(-2,), (200,), (201,), (None,), (None,)]
    )


@pytest.mark.parametrize(
    "table", [CUSTOMERS, ORDER_ITEMS], ids=lambda table: table.name
)
def test_key_prescan_does_not_change_row_classification(shop, scratch, table):
    columns = ["row_no", "raw", table.key, "fate", "violations"]
    assert collect_rows(shop.judged(table, scratch), *columns) == collect_rows(
        shop.judged(table), *columns
    )
