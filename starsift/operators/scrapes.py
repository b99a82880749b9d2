"""Aggregate fleet-wide metrics from the cumulative counters scraped from each replica."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    col,
    count,
    count_if,
    desc,
    inline,
    lag,
    last,
    lit,
    transform,
    when,
)

from starsift.functions import times
from starsift.functions.histograms import (
    LATENCY_BOUNDS,
    LATENCY_PERCENTS,
    histogram_quantiles,
)
from starsift.functions.numbers import is_finite, safe_divide
from starsift.functions.text import null_to_empty
from starsift.operators.ordering import top_per_group
from starsift.sources.scratch import checkpoint

QUANTILE_WINDOW_SECONDS = 5 * times.MINUTE
DURATION_BUCKET_METRIC = "request_duration_seconds_bucket"
PREDICTIONS_METRIC = "predictions_total"

# Maps each summary column to its source metric.
HEADLINE_METRICS = {
    "requests": "requests_total",
    "errors": "errors_total",
    "low_confidence": "low_confidence_predictions_total",
    "in_progress": "requests_in_progress",
}

_SERIES_KEYS = ("pod", "metric", "tag", "le")


def counter_deltas(scrapes: DataFrame, series_filter: Column) -> DataFrame:
    """Compute per-sample deltas for the matching series, flagging counter resets as `restarted`.

    Each series is partitioned by hour to spread long-lived series over many tasks. The first
    sample of each hour is then compared with the last sample of the series' previous hour.
    """
    hour_window = Window.partitionBy(*_SERIES_KEYS, "hour").orderBy("scraped_at")
    full_hour_window = hour_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    samples = checkpoint(
        scrapes.select("pod", "scraped_at", inline("samples"))
        .filter(series_filter & is_finite("value"))
        .fillna("", ["tag", "le"])
        .groupBy(*_SERIES_KEYS, "scraped_at")
        .agg(F.max("value").alias("value"))
        .withColumn("hour", times.truncate_timestamp(col("scraped_at"), times.HOUR))
        .withColumns(
            {
                "previous": lag("value").over(hour_window),
                "closing": last("value").over(full_hour_window),
            }
        )
    )
    value = col("value")
    previous = col("previous")
    boundary_samples = samples.filter(previous.isNull()).withColumn(
        "previous",
        lag("closing").over(Window.partitionBy(*_SERIES_KEYS).orderBy("hour")),
    )
    return (
        samples.unionByName(boundary_samples)
        .dropna(subset="previous")
        .select(
            *_SERIES_KEYS,
            "scraped_at",
            when(value < previous, value).otherwise(value - previous).alias("step"),
            (value < previous).alias("restarted"),
        )
    )


def counter_rates(scrapes: DataFrame) -> DataFrame:
    """Compute the fleet-wide increase, rate and restart count per minute, counter and tag."""
    minute = times.truncate_timestamp(col("scraped_at"), times.MINUTE).alias(
        "minute_start"
    )
    return (
        counter_deltas(scrapes, col("metric").endswith("_total"))
        .groupBy(minute, "metric", "tag")
        .agg(
            F.sum("step").alias("increase"),
            (F.sum("step") / times.MINUTE).alias("per_second"),
            count_if("restarted").alias("restarts"),
        )
    )


def merged_latency_quantiles(scrapes: DataFrame) -> DataFrame:
    """Compute latency quantiles per window and endpoint from all replicas' histogram deltas."""
    bounds = [*map(str, LATENCY_BOUNDS), "+Inf"]
    is_latency_bucket = (col("metric") == DURATION_BUCKET_METRIC) & col("le").isin(
        bounds
    )
    window_start = times.truncate_timestamp(col("scraped_at"), QUANTILE_WINDOW_SECONDS)
    deltas = (
        F.sum(when(col("le") == bound, col("step")).otherwise(0.0)) for bound in bounds
    )
    # Keep cumulative counts monotonic: a bucket may be missing a sample that a lower bucket has.
    counts = transform("growth", lambda _, i: array_max(F.slice("growth", 1, i + 1)))
    quantiles = histogram_quantiles(
        col("counts"), col("requests"), LATENCY_BOUNDS, LATENCY_PERCENTS
    )
    return (
        counter_deltas(scrapes, is_latency_bucket)
        .groupBy(window_start.alias("window_start"), col("tag").alias("endpoint"))
        .agg(array(*deltas).alias("growth"))
        .withColumns({"counts": counts, "requests": array_max("growth")})
        .filter(col("requests") > 0)
        .withColumns(quantiles)
        .drop("growth", "counts")
    )


def _get_latest_scrape_per_minute(scrapes: DataFrame, *columns: Column) -> DataFrame:
    minute = times.truncate_timestamp(col("scraped_at"), times.MINUTE).alias(
        "minute_start"
    )
    valid_scrapes = scrapes.dropna(subset="samples").select(
        minute, "pod", "scraped_at", "scrape_id", *columns
    )
    latest_first = [desc("scraped_at"), desc("scrape_id")]
    return top_per_group(valid_scrapes, ["minute_start", "pod"], latest_first, 1)


def _finite_samples(metric: str) -> Column:
    return F.filter(
        "samples", lambda sample: (sample.metric == metric) & is_finite(sample.value)
    )


def fleet_totals(scrapes: DataFrame) -> DataFrame:
    """Sum the headline metrics per minute, using each replica's latest scrape in that minute."""
    scrape_totals = (
        aggregate(
            _finite_samples(metric).value, lit(0.0), lambda acc, x: acc + x
        ).alias(name)
        for name, metric in HEADLINE_METRICS.items()
    )
    return (
        _get_latest_scrape_per_minute(scrapes, *scrape_totals)
        .groupBy("minute_start")
        .agg(
            count("*").alias("pods"),
            *(F.sum(name).alias(name) for name in HEADLINE_METRICS),
        )
    )


def prediction_shares(scrapes: DataFrame) -> DataFrame:
    """Compute prediction counts and shares by class from each replica's last scrape per minute."""
    minute_total = F.sum("predictions").over(Window.partitionBy("minute_start"))
    return (
        _get_latest_scrape_per_minute(
            scrapes, _finite_samples(PREDICTIONS_METRIC).alias("readings")
        )
        .select("minute_start", inline("readings"))
        .groupBy("minute_start", null_to_empty("tag").alias("label"))
        .agg(F.sum("value").alias("predictions"))
        .withColumn("share", safe_divide("predictions", minute_total))
    )
