"""Integration tests for reports and ad hoc SQL over marts in a shared lake."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException

from shoplake.ingest.queries import apply_order_changes
from shoplake.marts.queries import customer_360
from shoplake.marts.stored import StoredMarts
from shoplake.ml.queries import batch_score_saved_model
from shoplake.ml.training import read_scored_dataset
from shoplake.plans.queries import refresh_marts_from_changes
from shoplake.reports import queries as reports
from shoplake.reports.adhoc import run_sql
from shoplake.sources.lake import Lake
from tests.support import to_sorted_tuples


def test_reports_and_sql_read_stored_mart(spark, small_dir, lake):
    customer_360(spark, small_dir, lake_dir=lake.root.path)
    for report in (reports.top_customers, reports.ltv_by_country):
        report_df = report(spark, small_dir, lake_dir=lake.root.path)
        assert all(
            "/analytics/customer_360/" in file for file in report_df.inputFiles()
        )
        assert to_sorted_tuples(report_df) == to_sorted_tuples(report(spark, small_dir))

    adhoc_df = reports.adhoc_sql_report(spark, small_dir, lake_dir=lake.root.path)
    assert not any("raw_events" in file for file in adhoc_df.inputFiles())
    assert to_sorted_tuples(adhoc_df) == to_sorted_tuples(
        reports.adhoc_sql_report(spark, small_dir)
    )


def test_view_name_can_be_parameterized_and_views_do_not_leak_between_queries(
    spark, small_dir
):
    statement = "SELECT count(*) FROM IDENTIFIER(:t)"
    query_kwargs = {"statement": statement, "parameters": {"t": "customer_360"}}
    assert to_sorted_tuples(
        reports.adhoc_sql_report(spark, small_dir, **query_kwargs)
    ) == [(120,)]
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
        run_sql(StoredMarts(Lake(spark)), **query_kwargs)
