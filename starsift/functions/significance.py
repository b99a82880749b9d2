"""P-values for the statistical tests used in drift detection."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, exp, java_method, lit, sequence, sqrt, when

NEGLIGIBLE_P_VALUE = 1e-9

# Below this the Kolmogorov series converges slowly, and its sum is 1 to twelve digits.
_KOLMOGOROV_FLOOR = 0.2
_KOLMOGOROV_TERMS = 100


def zero_if_negligible(p_value: Column) -> Column:
    """Replace p-values below `NEGLIGIBLE_P_VALUE` with 0, since their digits are not meaningful."""
    return when(p_value < NEGLIGIBLE_P_VALUE, 0.0).otherwise(p_value)


def chi_square_p_value(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Compute the upper-tail chi-square p-value using Spark's bundled Commons Math."""
    return java_method(
        lit("org.apache.commons.math3.special.Gamma"),
        lit("regularizedGammaQ"),
        degrees_of_freedom / 2.0,
        statistic / 2.0,
    ).cast("double")


def kolmogorov_smirnov_p_value(
    statistic: Column, first_size: Column, second_size: Column
) -> Column:
    """Compute the asymptotic two-sample KS p-value with Stephens' small-sample correction."""
    sqrt_effective_size = sqrt(1 / (1 / first_size + 1 / second_size))
    scaled_statistic = (
        sqrt_effective_size + 0.12 + 0.11 / sqrt_effective_size
    ) * statistic
    series = aggregate(
        sequence(lit(1), lit(_KOLMOGOROV_TERMS)),
        lit(0.0),
        lambda acc, j: acc
        + F.pow(-1.0, j - 1) * exp(-2 * F.pow(j * scaled_statistic, 2)),
    )
    return when(scaled_statistic < _KOLMOGOROV_FLOOR, 1.0).otherwise(2 * series)
