import math
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from starsift.plans import monitoring, monitoring_sql
from tests.support import (
    add_file,
    assert_matches_sql,
    assert_same_rows,
    read_table_rows,
)


def timestamp_at(seconds: float) -> datetime:
    return datetime(2026, 3, 7, 23, 59, 30) + timedelta(seconds=seconds)


def test_peak_concurrency_includes_carried_over_requests_and_excludes_just_ended(
    spark, tmp_path
):
    intervals = [
        (1, 15),
        (2, 15),
        (15, 20),
        (20, 31),
        (20.5, 30.25),
        (40, 40),
        (50, 45),
    ]
    events = [
        {
            "event_id": n,
            "metric": "request",
            "started_at": timestamp_at(start),
            "ts": timestamp_at(end),
        }
        for n, (start, end) in enumerate(intervals)
    ]
    gauge_df = monitoring.requests_in_progress(
        spark, add_file(tmp_path, "metric_events", events * 2)
    )
    assert_same_rows(
        gauge_df,
        [
            (timestamp_at(0), 2, 0, 2, 2),
            (timestamp_at(15), 3, 3, 2, 2),
            (timestamp_at(30), 0, 2, 0, 2),
        ],
    )


@pytest.mark.parametrize(
    "values", [[], [None, math.nan, math.inf, -0.5, 0.0, 0.1, 0.1, 0.6, 70.0]]
)
def test_queries_match_sql_for_edge_case_values_and_empty_input(
    spark, tmp_path, values
):
    metric_values = [
        (metric, value)
        for metric in ("request", "prediction", "other")
        for value in values
    ]
    events = [
        {"event_id": n, "ts": timestamp_at(n), "metric": metric, "value": value}
        for n, (metric, value) in enumerate(metric_values)
    ]
    input_dir = add_file(tmp_path, "metric_events", events * 2)
    sql_by_query = {
        monitoring.monitoring_overview: monitoring_sql.OVERVIEW,
        monitoring.service_counters: monitoring_sql.SERVICE_COUNTERS,
        monitoring.metric_histograms: monitoring_sql.HISTOGRAMS,
        monitoring.latency_quantiles: monitoring_sql.LATENCY_QUANTILES,
    }
    for query, sql in sql_by_query.items():
        assert_matches_sql(query(spark, input_dir), input_dir, sql)


def test_counter_rates_handle_gaps_hour_boundaries_and_restarts(spark, tmp_path):
    values_by_offset = {
        0: [5.0],
        15: [7.0, 9.0],
        30: None,
        45: [math.nan],
        60: [12.0],
        10_000: [2.0],
    }
    scrapes = [
        {
            "scrape_id": seconds,
            "pod": "a",
            "scraped_at": timestamp_at(seconds),
            "samples": values
            and [None, *({"metric": "errors_total", "value": v} for v in values)],
        }
        for seconds, values in values_by_offset.items()
    ]
    input_dir = add_file(tmp_path, "metric_scrapes", scrapes * 2)
    rates_df = monitoring.scrape_counter_rates(spark, input_dir)
    assert_same_rows(
        rates_df.select("minute_start", "increase", "restarts"),
        [
            (timestamp_at(-30), 4.0, 0),
            (timestamp_at(30), 3.0, 0),
            (timestamp_at(9990), 2.0, 1),
        ],
    )
    totals_df = monitoring.scrape_fleet_totals(spark, input_dir)
    assert_matches_sql(totals_df, input_dir, monitoring_sql.SCRAPED_FLEET_TOTALS)


def test_prediction_shares_use_latest_scrape_per_replica(spark, tmp_path):
    snapshots = [("a", 0, {"SPAM": 50.0}), ("a", 15, {"SPAM": 1.0, "NEUTRE": 2.0})]
    snapshots += [("b", 5, {"SPAM": 5.0, "NEUTRE": math.nan}), ("b", 35, {None: 0.0})]
    scrapes = [
        {
            "scrape_id": seconds,
            "pod": pod,
            "scraped_at": timestamp_at(seconds),
            "samples": [
                {"metric": "predictions_total", "tag": t, "value": counts[t]}
                for t in counts
            ],
        }
        for pod, seconds, counts in snapshots
    ]
    input_dir = add_file(tmp_path, "metric_scrapes", scrapes * 2)
    expected = [
        (timestamp_at(-30), "SPAM", 6.0, 0.75),
        (timestamp_at(-30), "NEUTRE", 2.0, 0.25),
    ]
    expected.append((timestamp_at(30), "", 0.0, 0.0))
    assert_same_rows(monitoring.scrape_prediction_shares(spark, input_dir), expected)


def test_approx_percentiles_stay_within_rank_error_bound(spark, data_dir):
    groups = defaultdict(dict)
    for event in read_table_rows(data_dir, "metric_events"):
        if event["metric"] == "request" and event["value"] is not None:
            hour = event["ts"].replace(minute=0, second=0, microsecond=0)
            groups[hour, event["endpoint"] or ""][event["event_id"]] = event["value"]
    actual = monitoring.approx_latency_percentiles(spark, data_dir).collect()
    assert {row[:2]: row.requests for row in actual} == {
        k: len(v) for k, v in groups.items()
    }
    for hour, endpoint, total, *estimates in actual:
        values = groups[hour, endpoint].values()
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            assert (
                sum(value < estimate for value in values)
                <= (quantile + 0.001) * total + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (quantile - 0.001) * total - 1
            )
