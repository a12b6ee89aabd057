"""Mean and population standard deviation of billed amounts, computed from exact sums.

The three *moments* (count, sum and sum of squares) are stored as decimals. They can be merged, weighted and
subtracted without precision loss, so a rounded limit never depends on aggregation order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterworks.schemas import AMOUNT, TOTAL

MOMENT_COLUMNS = ("amounts", "total", "squares")


def moment_aggregates(amount: Column) -> list[Column]:
    """Return aggregate expressions for the count, sum and sum of squares of the non-null amounts."""
    return [
        F.count(amount).alias("amounts"),
        F.sum(amount).alias("total"),
        F.sum(amount * amount).alias("squares"),
    ]


def round_amount(value: Column) -> Column:
    """Round half away from zero to two decimal places."""
    return F.round(value, 2).cast(AMOUNT)


def rounded_ratio(amount: Column, divisor: Column) -> Column:
    """Divide an amount by an integer and round the result. Return null if the divisor is zero."""
    return round_amount(F.try_divide(amount.cast(TOTAL), divisor))


def _scaled_stddev_hundredths() -> Column:
    """Return count * stddev in hundredths, which makes the radicand an integer so rounding ties stay exact in a double."""
    total = F.col("total")
    return F.sqrt(
        ((F.col("amounts") * F.col("squares") - total * total) * 10000).cast("double")
    )


def _divide_hundredths_by_count(hundredths: Column) -> Column:
    return (
        F.round(F.try_divide(hundredths, F.col("amounts"))).cast("decimal(18,0)") / 100
    ).cast(AMOUNT)


def rounded_mean() -> Column:
    """Compute the rounded mean from the moment columns."""
    return rounded_ratio(F.col("total"), F.col("amounts"))


def rounded_stddev() -> Column:
    """Compute the rounded population standard deviation from the moment columns."""
    return _divide_hundredths_by_count(_scaled_stddev_hundredths())


def usage_limit(num_stddevs: Column | float) -> Column:
    """Compute mean + num_stddevs * stddev from the moment columns, rounding only at the end. Null if the count is 0."""
    return _divide_hundredths_by_count(
        (F.col("total") * 100).cast("double")
        + _scaled_stddev_hundredths() * num_stddevs
    )


def clip(value: Column, bound: float) -> Column:
    """Clip a value to ``[-bound, bound]`` so that a single outlier cannot dominate a mean. Nulls are preserved."""
    return F.when(value > bound, bound).when(value < -bound, -bound).otherwise(value)
