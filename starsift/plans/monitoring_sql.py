"""DuckDB SQL equivalents of the plans in `starsift.plans.monitoring`."""

from starsift.plans.shared_sql import (
    CONFIDENCE_BOUND_LIST,
    LATENCY_BOUND_LIST,
    bucket_quantile,
    cumulative_bucket_counts,
    quantile_columns,
)

EVENTS = """(
    SELECT DISTINCT * REPLACE (coalesce(endpoint, '') AS endpoint, coalesce(label, '') AS label)
    FROM metric_events
)"""

HEALTH_COUNT_COLUMNS = """
    count(*) FILTER (metric = 'request') AS requests,
    count(*) FILTER (metric = 'error') AS errors,
    count(*) FILTER (metric = 'prediction') AS predictions,
    count(*) FILTER (metric = 'prediction' AND value < 0.6) AS low_confidence,
    count(*) FILTER (metric = 'feedback') AS feedbacks"""

OVERVIEW = f"""
    WITH durations AS (FROM {EVENTS} WHERE metric = 'request' AND isfinite(value)),
    recent AS (
        SELECT len(seconds) AS n, {cumulative_bucket_counts("seconds", LATENCY_BOUND_LIST)} AS counts
        FROM (
            SELECT list(value) AS seconds FROM durations
            WHERE ts > (SELECT max(ts) FROM metric_events) - INTERVAL 5 MINUTE
        )
    )
    SELECT {HEALTH_COUNT_COLUMNS},
        (SELECT 1000 * avg(value) FROM durations) AS mean_duration_ms,
        (SELECT {bucket_quantile("counts", "n", LATENCY_BOUND_LIST, 95)} FROM recent WHERE n > 0)
            AS recent_p95_seconds
    FROM {EVENTS}"""

SERVICE_COUNTERS = f"""
    WITH series AS (
        SELECT 'requests' AS counter_name, endpoint, coalesce(http_method, '') AS http_method,
            coalesce(status_code::VARCHAR, '') AS status_code, '' AS label, count(*) AS total
        FROM {EVENTS} WHERE metric = 'request' GROUP BY ALL
        UNION ALL
        SELECT metric || 's', '', '', '', label, count(*)
        FROM {EVENTS} WHERE metric IN ('prediction', 'error') GROUP BY ALL
        UNION ALL
        SELECT 'feedback', '', '', '', '', count(*) FROM {EVENTS} WHERE metric = 'feedback'
        UNION ALL
        SELECT 'low_confidence', '', '', '', '', count(*)
        FROM {EVENTS} WHERE metric = 'prediction' AND value < 0.6
    )
    SELECT *, total / greatest(sum(total) OVER (PARTITION BY counter_name), 1) AS share
    FROM series"""

HISTOGRAMS = f"""
    WITH observations AS (
        SELECT metric, if(metric = 'request', endpoint, '') AS endpoint, value,
            list_append(CASE metric
                WHEN 'request' THEN {LATENCY_BOUND_LIST}
                WHEN 'prediction' THEN {CONFIDENCE_BOUND_LIST}
                ELSE [1, 5, 10, 25, 50, 100, 200, 500] END, NULL) AS bounds
        FROM {EVENTS} WHERE metric IN ('request', 'prediction', 'batch') AND isfinite(value)
    )
    SELECT metric, endpoint, bucket_no, upper_bound,
        count(*) FILTER (upper_bound IS NULL OR value <= upper_bound) AS cumulative_count,
        sum(value) AS value_sum
    FROM (
        SELECT *, generate_subscripts(bounds, 1)::INT AS bucket_no, unnest(bounds) AS upper_bound
        FROM observations
    )
    GROUP BY ALL"""

LATENCY_QUANTILES = f"""
    WITH endpoints AS (
        SELECT endpoint, count(*) AS requests, list(value) AS seconds,
            quantile_cont(value, [0.5, 0.95, 0.99]) AS exact
        FROM {EVENTS} WHERE metric = 'request' AND isfinite(value) GROUP BY ALL
    )
    SELECT endpoint, pct / 100 AS q, requests,
        {bucket_quantile("counts", "requests", LATENCY_BOUND_LIST, "pct")} AS bucket_quantile,
        exact_quantile
    FROM (
        SELECT *, {cumulative_bucket_counts("seconds", LATENCY_BOUND_LIST)} AS counts,
            unnest([50, 95, 99]) AS pct, unnest(exact) AS exact_quantile
        FROM endpoints
    )"""

REQUESTS_IN_PROGRESS = f"""
    WITH spans AS (FROM {EVENTS} WHERE metric = 'request' AND started_at < ts),
    changes AS (
        SELECT started_at AS instant, 1 AS change FROM spans UNION ALL SELECT ts, -1 FROM spans
    ),
    levels AS (
        SELECT *, sum(change) OVER (ORDER BY instant)::BIGINT AS level
        FROM (
            FROM changes UNION ALL SELECT time_bucket(INTERVAL 15 SECOND, instant), 0 FROM changes
        )
    )
    SELECT time_bucket(INTERVAL 15 SECOND, instant) AS slot_start,
        count(*) FILTER (change = 1) AS started, count(*) FILTER (change = -1) AS ended,
        arg_max(level, instant) AS in_progress, max(level) AS peak
    FROM levels GROUP BY ALL"""

_COUNTER_DELTAS = """
    WITH readings AS (
        SELECT pod, metric, coalesce(tag, '') AS tag, coalesce(le, '') AS le, scraped_at,
            max(value) AS value
        FROM (SELECT pod, scraped_at, unnest(samples, recursive := true) FROM metric_scrapes)
        WHERE isfinite(value) GROUP BY ALL
    )
    SELECT *, lag(value) OVER (PARTITION BY pod, metric, tag, le ORDER BY scraped_at) AS previous,
        if(value < previous, value, value - previous) AS step
    FROM readings QUALIFY previous IS NOT NULL"""

SCRAPED_COUNTER_RATES = f"""
    SELECT date_trunc('minute', scraped_at) AS minute_start, metric, tag, sum(step) AS increase,
        sum(step) / 60 AS per_second, count(*) FILTER (value < previous) AS restarts
    FROM ({_COUNTER_DELTAS}) WHERE ends_with(metric, '_total') GROUP BY ALL"""

SCRAPED_LATENCY_QUANTILES = f"""
    WITH growth AS (
        SELECT time_bucket(INTERVAL 5 MINUTE, scraped_at) AS window_start, tag AS endpoint,
            list_position(
                ['0.01', '0.025', '0.05', '0.1', '0.25', '0.5', '1.0', '2.5', '5.0', '+Inf'], le
            ) AS bucket_no,
            sum(step) AS total
        FROM ({_COUNTER_DELTAS}) WHERE metric = 'request_duration_seconds_bucket' GROUP BY ALL
    ),
    cumulative AS (
        SELECT window_start, endpoint, bound_no,
            max(sum(if(bucket_no = bound_no, total, 0)))
                OVER (PARTITION BY window_start, endpoint ORDER BY bound_no) AS up_to
        FROM (SELECT *, unnest(range(1, 11)) AS bound_no FROM growth)
        GROUP BY window_start, endpoint, bound_no
    )
    SELECT window_start, endpoint, requests,
        {quantile_columns("counts", "requests", LATENCY_BOUND_LIST, (50, 95, 99))}
    FROM (
        SELECT window_start, endpoint, list(up_to ORDER BY bound_no) AS counts,
            max(up_to) AS requests
        FROM cumulative GROUP BY ALL
    )
    WHERE requests > 0"""

_LATEST_SCRAPES = """
    SELECT DISTINCT ON (minute_start, pod) date_trunc('minute', scraped_at) AS minute_start, *
    FROM metric_scrapes WHERE samples IS NOT NULL ORDER BY scraped_at DESC, scrape_id DESC"""

SCRAPED_PREDICTION_SHARES = f"""
    SELECT minute_start, coalesce(tag, '') AS label, sum(value) AS predictions,
        coalesce(predictions / nullif(sum(predictions) OVER (PARTITION BY minute_start), 0), 0)
            AS share
    FROM (SELECT minute_start, unnest(samples, recursive := true) FROM ({_LATEST_SCRAPES}))
    WHERE metric = 'predictions_total' AND isfinite(value) GROUP BY minute_start, label"""

SCRAPED_FLEET_TOTALS = f"""
    WITH pages AS ({_LATEST_SCRAPES}),
    readings AS (
        SELECT minute_start, pod, entry.metric, if(isfinite(entry.value), entry.value, 0) AS value
        FROM (SELECT minute_start, pod, unnest(list_append(samples, NULL)) AS entry FROM pages)
    )
    SELECT minute_start, count(DISTINCT pod) AS pods,
        sum(if(metric = 'requests_total', value, 0)) AS requests,
        sum(if(metric = 'errors_total', value, 0)) AS errors,
        sum(if(metric = 'low_confidence_predictions_total', value, 0)) AS low_confidence,
        sum(if(metric = 'requests_in_progress', value, 0)) AS in_progress
    FROM readings GROUP BY ALL"""
