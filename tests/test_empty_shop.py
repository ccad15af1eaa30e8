"""Test that reports still return one row per requested item when all input tables are empty."""

import pytest

from shoplake.cli import all_queries
from tests.support import make_data_dir

EXPECTED_ROW_COUNTS = {
    "check_source_constraints": 21,
    "chi_square_drift": 3,
    "column_profile": 7,
    "export_sorted_training_set": 0,
    "feature_freshness": 3,
    "historical_features": 0,
    "ks_drift": 8,
    "series_count": 31,
    "stream_apply_order_changes": 0,
    "sync_orders_by_cursor": 0,
    "training_serving_skew": 7,
}


@pytest.mark.parametrize("name", EXPECTED_ROW_COUNTS)
def test_query_handles_empty_tables(spark, tmp_path, name):
    assert (
        len(all_queries()[name](spark, make_data_dir(tmp_path)).collect())
        == EXPECTED_ROW_COUNTS[name]
    )
