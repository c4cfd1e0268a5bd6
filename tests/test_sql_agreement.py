"""Tests that every job with a reference SQL query returns the same rows as DuckDB."""

import pytest

from orderlake import crosscheck
from orderlake.jobs import discover_jobs
from orderlake.reports.suite import REPORTS, run_report_suite
from orderlake.sources.layers import Layer
from tests.exports import write_landing
from tests.helpers import assert_matches_sql, collect_as_dict

JOBS = discover_jobs()
JOBS_WITH_SQL = [
    name for name, job in JOBS.items() if crosscheck.get_sql_path(job).exists()
]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql(spark, sample, name):
    assert assert_matches_sql(JOBS[name](spark, sample), JOBS[name], sample) > 0


@pytest.mark.parametrize(
    "name",
    [
        "load_violations",
        "order_field_changes",
        "activity_outside_lifetime",
        "double_charges",
        "revenue_rollup",
        "top_products_by_margin",
        "customer_identity_groups",
        "similar_customer_pairs",
        "staging_column_profile",
        "flag_unusual_records",
        "stream_daily_payment_totals",
    ],
)
def test_job_handles_edge_case_values(spark, awkward, name):
    assert_matches_sql(JOBS[name](spark, awkward), JOBS[name], awkward)


@pytest.mark.parametrize(
    "name",
    [
        "migrate_staging_to_core",
        "staging_column_profile",
        "staged_text_totals",
        "stream_stage_export_files",
        "customer_identity_groups",
        "products_bought_together",
        "serve_reports_from_layouts",
        "purge_soft_deleted",
    ],
)
def test_job_handles_empty_exports(spark, tmp_path, name):
    landing_dir = write_landing(tmp_path)
    assert_matches_sql(JOBS[name](spark, landing_dir), JOBS[name], landing_dir)


def test_suite_writes_all_reports_for_published_load(
    spark, sample, warehouse, tmp_path
):
    counts = collect_as_dict(
        run_report_suite(spark, warehouse, str(tmp_path)), "report", "n_rows"
    )
    snapshot = Layer(spark, str(tmp_path / "reports")).snapshot()
    assert len(counts) == 18
    for report in REPORTS:
        report_df = snapshot.table(report.__name__)
        assert_matches_sql(report_df, report, sample)
        assert counts[report.__name__] == report_df.count() > 0
