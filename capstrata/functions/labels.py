"""Column expressions for market cap tiers and conditional label arrays."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, concat, lit, when

from capstrata.settings import HIGHCAP, HIGHCAP_THRESHOLD, LOWCAP


def assign_tier(market_cap: Column, threshold: float = HIGHCAP_THRESHOLD) -> Column:
    """Return the market cap tier: high at or above ``threshold``, low below it, and null for a null cap."""
    return when(market_cap >= threshold, HIGHCAP).when(market_cap < threshold, LOWCAP)


def collect_matching_labels(rules: Iterable[tuple[Column, Column | str]]) -> Column:
    """Return an array of the labels whose condition is true, in input order; empty if none match.

    Uses ``concat`` because it supports codegen, unlike ``array_compact`` and ``filter``.
    """
    empty_array = array().cast("array<string>")
    return concat(
        empty_array,
        *(
            when(condition, array(lit(label))).otherwise(empty_array)
            for condition, label in rules
        ),
    )


def collect_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in mapping order."""
    return collect_matching_labels(
        (condition, name) for name, condition in conditions.items()
    )


def find_changed_fields(old: Column, new: Column, fields: Iterable[str]) -> Column:
    """Return the names of the fields that differ between two structs, using null-safe equality."""
    return collect_matching_names(
        {name: ~old[name].eqNullSafe(new[name]) for name in fields}
    )
