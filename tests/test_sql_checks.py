"""Each job against the same result stated in DuckDB SQL over the same tables."""

import pytest

from epiflow.plans import feature_sql, history, logs, messages, models, reports, spellings, spread
from tests.compare import assert_same, duck

REPORTS = ["count_by_type", "count_by_location", "count_by_severity", "category_shares",
           "type_severity_crosstab", "location_severity_crosstab", "avg_severity_by_location",
           "severity_by_hour", "distinct_severities", "location_frequency_rank", "monthly_by_type",
           "monthly_by_location_type", "monthly_trend_slice", "outbreaks_by_location",
           "monthly_outbreaks", "weekday_by_location", "outbreak_timeline", "outbreak_episodes",
           "anomaly_rate_by_location_month", "cumulative_severity_by_type",
           "cumulative_severity_by_location", "history_preview", "outbreak_rate_spikes"]
HISTORY = ["normalize_timestamps", "calendar_features", "month_labels", "event_hour_day",
           "extended_calendar", "history_validation", "observed_cities", "city_severity_map",
           "predicted_label_counts", "weighted_metrics", "binary_metrics", "confusion_matrix",
           "positive_class_weight"]
LOGS = [("positional_fields", "POSITIONAL_FIELDS_SQL"), ("event_type_counter", "EVENT_TYPE_COUNTER_SQL"),
        ("location_counter", "LOCATION_COUNTER_SQL"), ("log_word_count", "LOG_WORD_COUNT_SQL"),
        ("merge_partial_counts", "MERGE_PARTIAL_COUNTS_SQL")]
MESSAGES = ["decode_messages", "unrouted_events", "append_training_rows", "training_stream_drift"]
FEATURES = ["frequency_index", "feature_vectors", "ordinal_encode", "correlation_matrix"]

CASES = ([(reports, n, n.upper() + "_SQL") for n in REPORTS]
         + [(reports, "severity_score_rows", "SEVERITY_SCORE_SQL")]
         + [(history, n, n.upper() + "_SQL") for n in HISTORY]
         + [(logs, n, s) for n, s in LOGS]
         + [(messages, n, n.upper() + "_SQL") for n in MESSAGES]
         + [(spellings, "unify_spellings", "UNIFY_SPELLINGS_SQL"), (spread, "outbreak_spread", "OUTBREAK_SPREAD_SQL")]
         + [(models, n, None) for n in FEATURES])


@pytest.fixture(scope="module")
def cons(sf001, odd_dir):
    return {"sf0.01": (sf001, duck(sf001)), "odd": (odd_dir, duck(odd_dir))}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name,sql_name", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, cons, which, module, name, sql_name):
    data_dir, con = cons[which]
    sql = getattr(feature_sql if sql_name is None else module, sql_name or name.upper() + "_SQL")
    assert_same(getattr(module, name)(spark, data_dir), con, sql)
