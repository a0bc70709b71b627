"""Sums, rates and ratios with explicit handling of nulls and division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def sum_or_zero(measure: Column | str, where: Column | None = None) -> Column:
    """Sum ``measure`` over rows matching ``where``, returning 0 if there are no non-null values."""
    filtered_measure = measure if where is None else when(where, _to_column(measure))
    return coalesce(F.sum(filtered_measure), lit(0))


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Return the quotient as an unrounded double, or null if the divisor is 0."""
    return try_divide(
        _to_column(dividend).cast("double"), _to_column(divisor).cast("double")
    )


def share(part: Column | str, total: Column | str) -> Column:
    """Like :func:`safe_divide`, but also return null if corrections have made ``total`` negative."""
    return when(_to_column(total) > 0, safe_divide(part, total))


def per_1000(amount: Column | str, denominator: Column | str = "population") -> Column:
    """Compute ``(1000 * amount) / denominator``. Multiplying first leaves a single rounding step."""
    return safe_divide(_to_column(amount).cast("double") * 1000, denominator)
