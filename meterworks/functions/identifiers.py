"""Column expressions that normalise key formats across source systems."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_leading_zeros(col_name: str) -> Column:
    """Strip leading zeros. An all-zero value becomes an empty string."""
    return F.ltrim(F.col(col_name), F.lit("0"))


def is_valid_meter_id(col_name: str) -> Column:
    """Check that an id contains more than zeros and spaces, which unconfigured radios send as a placeholder."""
    return F.ltrim(F.col(col_name), F.lit("0 ")) != ""


def to_numeric_key(col_name: str) -> Column:
    """Convert a string key to the integer key used in the fact tables, or 0 if it is not all digits."""
    key = F.col(col_name)
    return F.coalesce(
        F.when(key.rlike(r"\A[0-9]+\z"), key.try_cast("bigint")), F.lit(0)
    )


def parse_canonical_int(col_name: str) -> Column:
    """Parse an integer in canonical decimal form. Return null for padded or non-numeric strings."""
    parsed = F.col(col_name).try_cast("bigint")
    return F.when(parsed.cast("string") == F.col(col_name), parsed)
