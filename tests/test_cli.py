"""End-to-end CLI tests, from raw file ingestion to model monitoring."""

import pytest

from shoplake.cli import all_queries, main
from tests.support import to_sorted_tuples

JDBC_CATALOG = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"


def test_jobs_read_upstream_outputs_from_lake(spark, small_dir, tmp_path, capsys):
    def run_cli(*args: str) -> str:
        assert (
            main([*args, "--lake-dir", str(tmp_path / "lake"), "--show", "10000"]) == 0
        )
        return capsys.readouterr().out

    assert "support_tickets" in run_cli("ingest", "--data", small_dir)
    assert "success" in run_cli(
        "build", "--namespace", "retail_raw", "--snapshot-date", "2024-03-01"
    )
    assert "daily_forest" in run_cli("publish-and-train")
    assert "|120 " in run_cli("materialize", "--until", "2024-03-02")
    assert "churn_training_suite" in run_cli("validate")
    assert "prediction_probability" in run_cli("monitor")
    count_sql = "SELECT count(*) + :offset FROM online.customer_stats"
    assert "|1120 " in run_cli("sql", count_sql, "--parameters", '{"offset": 1000}')
    join_sql = "SELECT max(order_id) FROM customer_360 JOIN order_ops_overview USING (customer_id)"
    assert "NULL" not in run_cli("sql", join_sql)
    assert "training_runs" in run_cli("tables")
    run_cli("materialize", "--until", "2024-03-03")
    run_cli("materialize", "--until", "2024-03-04")
    assert "online.customer_stats" in run_cli("unused-folders")


def test_query_accepts_parameters_as_options_and_saves_output(
    spark, small_dir, tmp_path
):
    output_path = str(tmp_path / "top")
    options = [
        "--data",
        small_dir,
        "--k",
        "2",
        "--snapshot-date",
        "2030-01-01",
        "--save",
        output_path,
    ]
    assert main(["query", "top_customers", *options]) == 0
    assert to_sorted_tuples(
        spark.read.parquet(output_path), "place", "churn_label"
    ) == [(1, 1), (2, 1)]


def test_export_creates_and_overwrites_marts_in_external_catalog(spark, lake):
    spark.conf.set("spark.sql.catalog.other", JDBC_CATALOG)
    spark.conf.set(
        "spark.sql.catalog.other.url", "jdbc:derby:memory:exported;create=true"
    )
    for row_count in (3, 2):
        lake.analytics.table("things").replace(spark.range(row_count))
        assert main(["export", "--lake-dir", lake.root.path, "--to", "other.APP"]) == 0
    assert to_sorted_tuples(spark.table("other.APP.things")) == [(0,), (1,)]


def test_job_with_missing_input_exits_with_clear_error(spark, tmp_path, capsys):
    assert main(["retrain", "--lake-dir", str(tmp_path)]) == 1
    assert "churn_training_dataset has not been built" in capsys.readouterr().err


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in all_queries())
