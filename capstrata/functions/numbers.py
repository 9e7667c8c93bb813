"""NaN handling, decimal rounding and other arithmetic on doubles."""

from decimal import Context, Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    covar_pop,
    format_string,
    get,
    lit,
    log,
    nanvl,
    shiftright,
    sort_array,
    stddev_pop,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

_EXACT_INTEGER_LIMIT = 2.0**53


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark treats NaN as greater than any other number."""
    return nanvl(value, lit(None).cast("double"))


def to_decimal(value: Column, decimal_type: DecimalType) -> Column:
    """Cast a double to decimal via its shortest representation, rounding half away from zero; null on overflow.

    Spark's cast uses the JVM's string representation of the double. From 2**53 upward, Java 17 emits
    spurious digits (2e23 becomes 1.9999999999999998E23), so those values use the shortest string that
    round-trips to the same double instead.
    """
    if 10 ** (decimal_type.precision - decimal_type.scale) <= _EXACT_INTEGER_LIMIT:
        return value.try_cast(decimal_type)
    candidates = [format_string(f"%.{decimals}e", value) for decimals in (14, 15, 16)]
    shortest = coalesce(
        *(when(text.try_cast("double") == value, text) for text in candidates)
    )
    return when(
        F.abs(value) < _EXACT_INTEGER_LIMIT, value.try_cast(decimal_type)
    ).otherwise(shortest.try_cast(decimal_type))


def overflows_decimal(value: Column, decimal_type: DecimalType) -> Column:
    """Check whether a double overflows ``decimal_type`` after rounding.

    Rounding is monotonic, so comparing against the smallest value that overflows avoids a decimal
    conversion per row.
    """
    half_step = Decimal(5).scaleb(-decimal_type.scale - 1)
    bound = Context(prec=decimal_type.precision + 1).subtract(
        10 ** (decimal_type.precision - decimal_type.scale), half_step
    )
    return F.abs(value) >= float(bound)


def format_percent(count: Column, total: Column) -> Column:
    """Format a ratio of counts as a percentage with one decimal place, rounding half to even."""
    percent = try_divide(
        (count * 100).cast("decimal(18,0)"), total.cast("decimal(16,0)")
    )
    return bround(percent, 1).cast("string")


def log_if_positive(value: Column) -> Column:
    """Return the natural logarithm of a positive value, otherwise null."""
    return when(value > 0, log(value))


def array_median(numbers: Column) -> Column:
    """Return the median of an array, or null if it is empty. The array must not contain nulls."""
    sorted_values = sort_array(numbers)
    size = F.size(numbers)
    return (
        get(sorted_values, shiftright(size - 1, 1))
        + get(sorted_values, shiftright(size, 1))
    ) / 2


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate function: return the weighted mean of ``value`` over rows with a positive ``weight``."""
    valid_weight = when((weight > 0) & value.isNotNull(), weight)
    return try_divide(F.sum(value * valid_weight), F.sum(valid_weight))


def has_multiple_values(value: Column) -> Column:
    """Aggregate function: check for multiple distinct values. Rounding error makes variance unreliable for this."""
    return F.min(value) < F.max(value)


def safe_corr(x: Column, y: Column) -> Column:
    """Aggregate function: return the Pearson correlation, or null instead of an error if either input is constant."""
    coefficient = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(has_multiple_values(x) & has_multiple_values(y), coefficient)
