"""Test that packed IDs give the same results as their string form."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from fragboard.functions.packing import pack_ids, unpack_ids
from fragboard.operators.boards import operator_board
from fragboard.sources.local import create_local_table
from tests.support import create_log_df, match, row

BOUNDARY_UUIDS = [
    "00000000-0000-4000-8000-000000000000",
    "ffffffff-ffff-4fff-bfff-ffffffffffff",
]


@settings(max_examples=3, deadline=None, derandomize=True, database=None)
@given(st.lists(st.uuids(version=4).map(str), min_size=100, max_size=100))
def test_packed_ids_preserve_sort_order_and_round_trip(spark, ids):
    ids_df = create_local_table(
        spark,
        "match_id string",
        [(match_id,) for match_id in [*ids, None, *BOUNDARY_UUIDS]],
    )
    unpacked_df = unpack_ids(pack_ids(ids_df).orderBy("match_id"))
    assert [record.match_id for record in unpacked_df.collect()] == [
        None,
        *sorted(ids + BOUNDARY_UUIDS),
    ]


def test_packing_invalid_id_raises_instead_of_colliding(spark):
    with pytest.raises(Exception, match="CONVERSION_INVALID_INPUT"):
        pack_ids(
            create_local_table(spark, "match_id string", [("not-a-uuid",)])
        ).collect()


def test_custom_columns_are_not_packed_or_unpacked(spark):
    custom_columns = {
        "server_id": lit("ab12"),
        "region_id": lit("eu-west"),
        "tag": lit(b"raw"),
    }
    board_df = operator_board(
        create_log_df(spark, [row(1, 1)]).withColumns(custom_columns),
        by=list(custom_columns),
    )
    assert board_df.select(*custom_columns, "match_id").collect() == [
        ("ab12", "eu-west", b"raw", match(1))
    ]
