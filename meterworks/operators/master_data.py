"""Detect master data quality issues that cause the loads to drop, misattribute or hide consumption."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterworks.functions.identifiers import (
    parse_canonical_int,
    to_numeric_key,
    strip_leading_zeros,
)
from meterworks.operators.attribution import (
    ACCOUNT_KEY,
    DEVICE_VALIDITY_RANGE,
    DEVICE_REGISTER_KEY,
    PLACE_KEY,
    REGISTER_VALIDITY_RANGE,
    get_current_contracts,
    is_metered_division,
    filter_valid_on,
)
from meterworks.operators.billing import BILLED_METER_KEY, filter_active_meters
from meterworks.operators.graph import find_connected_components
from meterworks.operators.relations import (
    count_by_columns,
    aggregate_for_skew_join,
    union_all,
)
from meterworks.session import checkpoint_to_shared_dir

# Reasons a place is unattributed, indexed by the number of attribution stages it passes.
_UNATTRIBUTED_REASONS = (
    "unknown_place",
    "excluded_division",
    "no_valid_device",
    "no_valid_contract",
)
_KNOWN = 1
_METERED = 2
_EQUIPPED = 3
_CONTRACTED = 4


def find_unattributed_places(
    readings: DataFrame,
    links: DataFrame,
    locations: DataFrame,
    installations: DataFrame,
    installed_meters: DataFrame,
    day: date,
) -> DataFrame:
    """Return the places that have readings but no link on ``day``, with the reason attribution failed."""

    def tag_stage(
        stage: int, df: DataFrame, feed: Column, place_column: str
    ) -> DataFrame:
        return df.select(
            feed.alias("feed"),
            parse_canonical_int(place_column).alias("place_id"),
            F.lit(stage).alias("steps"),
        )

    devices = filter_valid_on(installed_meters, day, DEVICE_VALIDITY_RANGE)
    device_counts = count_by_columns(
        devices.selectExpr("devicelocation AS functionallocation"), "functionallocation"
    )
    registers = filter_valid_on(devices, day, REGISTER_VALIDITY_RANGE).selectExpr(
        "installation AS utilitiesinstallation"
    )
    register_counts = count_by_columns(registers, "utilitiesinstallation")
    metered_installations = installations.filter(is_metered_division())
    location_key = (F.lit("a"), "functionallocation")
    premise_key = (F.lit("b"), "utilitiespremise")
    place_stages = union_all(
        [
            tag_stage(_METERED, locations, *location_key),
            tag_stage(
                _EQUIPPED,
                locations.join(device_counts, "functionallocation"),
                *location_key
            ),
            tag_stage(_KNOWN, installations, *premise_key),
            tag_stage(_METERED, metered_installations, *premise_key),
            tag_stage(
                _EQUIPPED,
                metered_installations.join(register_counts, "utilitiesinstallation"),
                *premise_key
            ),
            tag_stage(_CONTRACTED, links, F.col("feed"), "place"),
        ]
    )
    reading_stats = readings.groupBy(*PLACE_KEY).agg(
        F.count("*").alias("readings"),
        F.min("reading_datetime").alias("first_time"),
        F.max("reading_datetime").alias("last_time"),
    )
    stages_passed = F.zeroifnull("steps")
    reason = F.when(F.isnull("place_id"), "no_place").otherwise(
        F.get(F.lit(list(_UNATTRIBUTED_REASONS)), stages_passed)
    )
    return (
        reading_stats.join(
            place_stages.groupBy(*PLACE_KEY).agg(F.max("steps").alias("steps")),
            list(PLACE_KEY),
            "left",
        )
        .filter(stages_passed < _CONTRACTED)
        .select(
            *PLACE_KEY, reason.alias("reason"), "readings", "first_time", "last_time"
        )
    )


def _compare_distinct_rows(first: DataFrame, second: DataFrame) -> DataFrame:
    """Return the distinct rows of two DataFrames with ``in_first`` and ``in_second`` flags. Nulls compare equal."""
    tagged = first.withColumn("side", F.lit(1)).union(
        second.withColumn("side", F.lit(2))
    )
    return tagged.groupBy(first.columns).agg(
        (F.min("side") == 1).alias("in_first"), (F.max("side") == 2).alias("in_second")
    )


def find_link_changes(old_links: DataFrame, new_links: DataFrame) -> DataFrame:
    """Return the links added or removed between two daily snapshots."""
    link_columns = ["feed", "place", *DEVICE_REGISTER_KEY, *ACCOUNT_KEY]
    return (
        _compare_distinct_rows(
            old_links.select(link_columns), new_links.select(link_columns)
        )
        .filter("place IS NOT NULL AND in_first != in_second")
        .selectExpr(*link_columns, "IF(in_first, 'removed', 'added') AS change")
    )


def find_account_key_mismatches(
    meter_contracts: DataFrame, meters: DataFrame, day: date
) -> DataFrame:
    """Return the (meter, partner, account) keys that appear in either contracts or billing, but not both."""
    contract_keys = get_current_contracts(meter_contracts, day).select(
        strip_leading_zeros("equipmentnumber").alias("meter_id"),
        F.col("businesspartnernumber").alias("partner"),
        to_numeric_key("contractaccount").cast("string").alias("account"),
    )
    compared_keys = _compare_distinct_rows(
        contract_keys, filter_active_meters(meters).select(*BILLED_METER_KEY)
    )
    meter_presence = aggregate_for_skew_join(
        compared_keys,
        ["meter_id"],
        meter_on_other_side=F.max("in_first") & F.max("in_second"),
    )
    return (
        compared_keys.filter("in_first != in_second")
        .selectExpr(
            "meter_id",
            "partner",
            "account",
            "IF(in_first, 'contracts', 'billing') AS found_in",
        )
        .join(meter_presence, "meter_id")
    )


def compute_premise_groups(connection_contracts: DataFrame) -> DataFrame:
    """Assign each premise to its connected component of partners and premises, linked by current or former accounts.

    Each premise is represented by its smallest partner number, so only premises with several partners produce
    edges. This keeps the graph far smaller than the input table.
    """
    partner_premises = connection_contracts.selectExpr(
        "business_partner_number AS partner", "premise_id"
    ).dropna()
    premise_nodes = aggregate_for_skew_join(
        partner_premises, ["premise_id"], node=F.min("partner")
    )
    components = find_connected_components(
        partner_premises.join(premise_nodes, "premise_id").select("partner", "node")
    )
    premise_groups = checkpoint_to_shared_dir(
        premise_nodes.join(components, "node", "left").selectExpr(
            "premise_id", "coalesce(root, node) AS group_id"
        )
    )
    group_members = premise_groups.unionByName(
        components.withColumnRenamed("root", "group_id"), allowMissingColumns=True
    )
    group_sizes = aggregate_for_skew_join(
        group_members,
        ["group_id"],
        partners=F.count("node") + 1,
        premises=F.count("premise_id"),
    )
    return premise_groups.join(group_sizes, "group_id").select(
        "premise_id", "group_id", "partners", "premises"
    )
