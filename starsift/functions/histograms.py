"""Fixed-bucket histograms and quantile estimates for dashboards."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, get, lit, size, try_divide, when

# Inclusive upper bounds of the buckets: seconds per request, confidence, reviews per batch.
LATENCY_BOUNDS = (0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0)
CONFIDENCE_BOUNDS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0)
BATCH_SIZE_BOUNDS = (1.0, 5.0, 10.0, 25.0, 50.0, 100.0, 200.0, 500.0)

LATENCY_PERCENTS = (50, 95, 99)
CONFIDENCE_PERCENTS = (25, 50, 75)


def cumulative_counts(
    value: Column, bounds: Sequence[float], weight: Column | int = 1
) -> Column:
    """Aggregate values into an array of cumulative counts, one per inclusive upper bound."""
    return array(
        *(F.sum(when(value <= bound, weight).otherwise(0)) for bound in bounds)
    )


def histogram_quantile(
    counts: Column, total: Column, bounds: Sequence[float], percent: Column | int
) -> Column:
    """Estimate a percentile from `cumulative_counts` by linear interpolation within a bucket.

    The first bucket starts at 0, and estimates are capped at the last bound. Returns null for an
    empty histogram. Using an integer `percent` keeps bucket selection exact.
    """
    bucket_index = size(F.filter(counts, lambda count: count * 100 < total * percent))
    edges = lit([0.0, *bounds])
    low = get(edges, bucket_index)
    high = get(edges, bucket_index + 1)
    prev_count = coalesce(get(counts, bucket_index - 1), lit(0))
    bucket_count = get(counts, bucket_index) - prev_count
    estimate = low + try_divide(
        (high - low) * (total * percent / 100 - prev_count), bucket_count
    )
    return when(total > 0, coalesce(estimate, lit(bounds[-1])))


def histogram_quantiles(
    counts: Column, total: Column, bounds: Sequence[float], percents: Sequence[int]
) -> dict[str, Column]:
    """Return a `histogram_quantile` estimate per percentile, keyed by name (p50, p95, etc.)."""
    return {
        f"p{percent}": histogram_quantile(counts, total, bounds, percent)
        for percent in percents
    }
