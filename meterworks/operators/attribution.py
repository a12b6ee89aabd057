"""Map a reading's location or premise to the device, register and account it is stored under.

A *link* is one such mapping through the master data on a given day. Links are resolved from the master tables
alone, so the readings are joined only once. Both link types share a schema and are deduplicated;
``link_repeated`` flags links that duplicate master rows would produce more than once.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterworks.functions.identifiers import parse_canonical_int
from meterworks.operators.relations import count_by_columns

DEVICE_VALIDITY_RANGE = ("devicevaliditystartdate", "devicevalidityenddate")
REGISTER_VALIDITY_RANGE = ("registervaliditystartdate", "registervalidityenddate")
OCCUPANCY_RANGE = ("utilitiesmoveindate", "utilitiesmoveoutdate")

PLACE_KEY = ("feed", "place_id")
DEVICE_REGISTER_KEY = ("equipmentnumber", "register")
ACCOUNT_KEY = ("businesspartnernumber", "contractaccount")
SEWER_DIVISION = "SW"

_DEVICE_COLUMNS = (
    "equipmentnumber",
    "installation",
    "register",
    "logicalregisternumber",
)
_CONTRACT_COLUMNS = (*ACCOUNT_KEY, "utilitiescontract", "regionalstructuregrouping")


def filter_valid_on(
    df: DataFrame, day: date, *date_ranges: tuple[str, str]
) -> DataFrame:
    """Keep rows whose date ranges all contain ``day``. Bounds are inclusive; a null bound never matches."""
    for start_col, end_col in date_ranges:
        df = df.filter(F.lit(day).between(F.col(start_col), F.col(end_col)))
    return df


def is_metered_division() -> Column:
    """Return whether an installation has a non-null division other than sewer."""
    return F.col("division") != SEWER_DIVISION


def get_current_contracts(meter_contracts: DataFrame, day: date) -> DataFrame:
    """Return the contracts whose device validity and occupancy ranges both contain ``day``."""
    return filter_valid_on(meter_contracts, day, DEVICE_VALIDITY_RANGE, OCCUPANCY_RANGE)


def _select_link_columns(
    joined_df: DataFrame, feed: str, place_col: str, premise: Column
) -> DataFrame:
    return joined_df.select(
        F.lit(feed).alias("feed"),
        F.col(place_col).alias("place"),
        parse_canonical_int(place_col).alias("place_id"),
        F.col("devicelocation").alias("functionallocation"),
        premise.alias("utilities_premise"),
        *_DEVICE_COLUMNS,
        *_CONTRACT_COLUMNS,
        F.expr("places > 1 OR devices > 1 OR contracts > 1").alias("link_repeated"),
    )


def links_by_location(
    locations: DataFrame,
    installed_meters: DataFrame,
    meter_contracts: DataFrame,
    day: date,
) -> DataFrame:
    """Build feed A's links by joining known locations to their devices and each register's contracts."""
    known_locations = locations.withColumnRenamed(
        "functionallocation", "devicelocation"
    )
    devices = filter_valid_on(installed_meters, day, DEVICE_VALIDITY_RANGE)
    contracts = get_current_contracts(meter_contracts, day)
    joined_df = (
        count_by_columns(devices, "devicelocation", *_DEVICE_COLUMNS, name="devices")
        .join(
            count_by_columns(known_locations, "devicelocation", name="places"),
            "devicelocation",
        )
        .join(
            count_by_columns(
                contracts, *DEVICE_REGISTER_KEY, *_CONTRACT_COLUMNS, name="contracts"
            ),
            list(DEVICE_REGISTER_KEY),
        )
    )
    return _select_link_columns(
        joined_df, "a", "devicelocation", premise=F.lit(None).cast("string")
    )


def links_by_premise(
    installations: DataFrame,
    installed_meters: DataFrame,
    meter_contracts: DataFrame,
    day: date,
) -> DataFrame:
    """Build feed B's links by joining each premise's metered installations to their valid registers and contracts."""
    metered_installations = installations.filter(
        is_metered_division()
    ).withColumnRenamed("utilitiesinstallation", "installation")
    devices = filter_valid_on(
        installed_meters, day, DEVICE_VALIDITY_RANGE, REGISTER_VALIDITY_RANGE
    )
    contracts = count_by_columns(
        get_current_contracts(meter_contracts, day),
        *DEVICE_REGISTER_KEY,
        *_CONTRACT_COLUMNS,
        "devicelocation",
        name="contracts",
    )
    joined_df = (
        count_by_columns(devices, *_DEVICE_COLUMNS, name="devices")
        .join(
            count_by_columns(
                metered_installations, "installation", "utilitiespremise", name="places"
            ),
            "installation",
        )
        .join(contracts, list(DEVICE_REGISTER_KEY))
    )
    return _select_link_columns(
        joined_df, "b", "utilitiespremise", premise=F.col("utilitiespremise")
    )
