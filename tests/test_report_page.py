"""The report page's tables, rolled up from one count cube, equal the standalone reports."""

import pytest

from epiflow.plans import history, report_page, reports
from epiflow.session import run_dir
from tests.compare import assert_same, duck


@pytest.fixture(scope="module")
def tables(spark, odd_dir):
    built, cube = report_page.report_tables(spark, odd_dir)
    yield built
    cube.unpersist()


@pytest.mark.parametrize("name", [
    "category_shares", "type_severity_crosstab", "location_severity_crosstab",
    "cumulative_severity_by_type", "cumulative_severity_by_location", "avg_severity_by_location",
    "monthly_by_type", "monthly_by_location_type", "monthly_trend_slice", "outbreaks_by_location",
    "monthly_outbreaks", "outbreak_timeline", "weekday_by_location", "severity_by_hour",
    "predicted_label_counts"])
def test_table_matches_sql(odd_dir, tables, name):
    module = reports if hasattr(reports, name.upper() + "_SQL") else history
    assert_same(tables[name], duck(odd_dir), getattr(module, name.upper() + "_SQL"))


def test_refresh_writes_every_table(spark, odd_dir):
    out = run_dir(spark, "test_report_page")
    summary = {r.table: r for r in report_page.report_page_refresh(spark, odd_dir, output=out).collect()}
    assert len(summary) == 15
    for name, row in summary.items():
        assert spark.read.parquet(row.path).count() == row.n_rows
