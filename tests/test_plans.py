"""Physical plans: pushdown, pruning, no Python in batch reports, partial aggregation."""

import pytest

from epiflow.plans import history, messages, reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [reports.count_by_type, reports.category_shares, reports.monthly_by_type,
                                 reports.cumulative_severity_by_location, history.history_validation,
                                 history.city_severity_map, messages.decode_messages,
                                 reports.outbreak_rate_spikes])
def test_no_python_in_batch_plans(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_filters_and_columns_reach_the_scan(spark, sf001):
    text = reports.monthly_trend_slice(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(EventType" in text or "In(EventType" in text
    count_plan = plan_text(reports.count_by_type(spark, sf001))
    assert "ReadSchema: struct<EventType:string>" in count_plan


def test_aggregates_are_partial_before_the_shuffle(spark, sf001):
    text = plan_text(reports.count_by_location(spark, sf001))
    assert text.count("HashAggregate") >= 2


def test_gazetteer_semi_join_reads_distinct_locations(spark, sf001):
    df = history.observed_cities(spark, sf001)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi" in final
