"""Monitoring: dashboard metrics for the scoring service, computed from events and scrapes."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import scrapes, service_metrics
from starsift.sources.tables import read_table


def monitoring_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the summary metrics: requests, errors, predictions, feedback and current latency."""
    return service_metrics.overview(read_table(spark, data_dir, "metric_events"))


def service_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by endpoint and status, predictions by class, errors by type and feedback."""
    return service_metrics.counters(read_table(spark, data_dir, "metric_events"))


def metric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cumulative histograms of request duration, confidence and batch size."""
    return service_metrics.histograms(read_table(spark, data_dir, "metric_events"))


def latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histogram-estimated and exact p50, p95 and p99 latency per endpoint."""
    return service_metrics.compare_latency_quantiles(
        read_table(spark, data_dir, "metric_events")
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly latency percentiles per endpoint, more precisely than fixed buckets allow."""
    return service_metrics.sketch_hourly_latency(
        read_table(spark, data_dir, "metric_events")
    )


def requests_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the fleet-wide gauge of in-progress requests, with peaks per 15-second window."""
    return service_metrics.in_progress_gauge(
        read_table(spark, data_dir, "metric_events")
    )


def scrape_counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet-wide rates for each minute from replica counters, handling counter resets."""
    return scrapes.counter_rates(read_table(spark, data_dir, "metric_scrapes"))


def scrape_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the replicas' latency histograms into quantiles per endpoint and five-minute window."""
    return scrapes.merged_latency_quantiles(
        read_table(spark, data_dir, "metric_scrapes")
    )


def scrape_fleet_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet-wide totals per minute from each replica's latest scrape in that minute."""
    return scrapes.fleet_totals(read_table(spark, data_dir, "metric_scrapes"))


def scrape_prediction_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution of the running replicas' predictions as of each minute."""
    return scrapes.prediction_shares(read_table(spark, data_dir, "metric_scrapes"))
