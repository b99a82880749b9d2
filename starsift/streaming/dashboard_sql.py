"""DuckDB reference queries for the final tables of `starsift.streaming.dashboard`."""

from starsift.plans.monitoring_sql import EVENTS, HEALTH_COUNT_COLUMNS
from starsift.plans.shared_sql import (
    CLASS_LIST,
    CONFIDENCE_BOUND_LIST,
    LATENCY_BOUND_LIST,
    cumulative_bucket_counts,
    label_shifts,
    quantile_columns,
)


def _sliding_windows_sql(metric: str, window_seconds: int) -> str:
    return f"""(
        SELECT *, time_bucket(INTERVAL 15 SECOND, ts) - to_seconds(unnest(range(0, {window_seconds}, 15)))
            AS window_start
        FROM {EVENTS} WHERE metric = '{metric}'
    )"""


def _sliding_quantiles_sql(
    metric: str, group_keys: str, bounds: str, percentiles: tuple[int, ...]
) -> str:
    return f"""
        WITH windows AS (
            SELECT {group_keys}, list(value) AS observed
            FROM {_sliding_windows_sql(metric, 300)} WHERE isfinite(value) GROUP BY ALL
        )
        SELECT {group_keys}, n AS {metric}s, {quantile_columns("counts", "n", bounds, percentiles)}
        FROM (
            SELECT *, len(observed) AS n, {cumulative_bucket_counts("observed", bounds)} AS counts FROM windows
        )"""


REQUEST_RATES = f"""
    SELECT window_start, endpoint, count(*) AS requests, count(*) / 60 AS per_second
    FROM {_sliding_windows_sql("request", 60)} GROUP BY ALL"""

PREDICTION_RATES = f"""
    SELECT window_start, label, count(*) AS predictions, predictions / 300 AS per_second,
        predictions / sum(predictions) OVER (PARTITION BY window_start) AS share
    FROM {_sliding_windows_sql("prediction", 300)} GROUP BY window_start, label"""

LATENCY_QUANTILES = _sliding_quantiles_sql(
    "request", "window_start, endpoint", LATENCY_BOUND_LIST, (50, 95, 99)
)

CONFIDENCE_QUARTILES = _sliding_quantiles_sql(
    "prediction", "window_start", CONFIDENCE_BOUND_LIST, (25, 50, 75)
)

HEALTH_COUNTS = f"""
    SELECT date_trunc('minute', ts) AS minute_start, {HEALTH_COUNT_COLUMNS}
    FROM {EVENTS} GROUP BY ALL"""

_SERVED_CLASSES = f"""(
    SELECT period, class AS label, count(*) FILTER (served = class) AS b,
        (SELECT count(*) FROM labeled_reviews WHERE dataset = 'train' AND label = class) AS a
    FROM (
        SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS period, label AS served,
            unnest({CLASS_LIST}) AS class
        FROM {EVENTS} WHERE metric = 'prediction' AND label IN {CLASS_LIST}
    )
    GROUP BY period, class
)"""

LABEL_DRIFT = f"""
    SELECT period AS window_start, label, b AS predictions, reference_pct, current_pct, drift_abs,
        mean_drift_pct, alert
    FROM ({label_shifts(_SERVED_CLASSES)})"""

LATE_EVENT_COUNTS = f"""
    SELECT date_trunc('minute', ts) AS minute_start, metric,
        count(*) FILTER (arrived_at <= ts + INTERVAL 10 MINUTE) AS on_time,
        count(*) FILTER (arrived_at > ts + INTERVAL 10 MINUTE) AS late,
        max(epoch_us(arrived_at) - epoch_us(ts)) / 1e6 AS max_delay_seconds
    FROM {EVENTS} GROUP BY ALL"""
