"""Indicator tokens and feature hashing for the linear models."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, lit, pmod, transform, xxhash64

from shelfcast.columns import IDENTITY_COLUMNS

NUM_HASH_SLOTS = 2**20

# Source columns for each token kind: nine categorical features, then six feature crosses.
TOKEN_KINDS = {name: [name] for name in IDENTITY_COLUMNS} | {
    "item_dayofweek": ["item_nbr", "day_of_week"],
    "store_item": ["store_nbr", "item_nbr"],
    "store_item_day": ["store_nbr", "item_nbr", "day_of_week"],
    "family_dayofweek": ["family", "day_of_week"],
    "promo_item": ["item_nbr", "promo_flag"],
    "item_weekofyear": ["item_nbr", "week_of_year"],
}


def tokens(kinds: Iterable[str] = TOKEN_KINDS) -> list[Column]:
    """Build one token column per kind, with values such as 'store_item_day=7_3000124_0'."""
    return [
        concat(lit(f"{kind}="), concat_ws("_", *TOKEN_KINDS[kind])) for kind in kinds
    ]


def cast_feature_values(values: Column, element_type: str) -> Column:
    """Cast array elements to ``element_type``, for use in the same projection as the tokens.

    The lambda excludes the projection from whole-stage codegen. With all tokens included, the
    generated method would be too large for the JVM to JIT-compile and would run many times slower.
    """
    return transform(values, lambda value: value.cast(element_type))


def hash_feature_name(name: Column | str) -> Column:
    """Return a 64-bit hash that depends only on the feature name."""
    return xxhash64(name)


def hash_slot(name: Column | str, num_slots: Column | int = NUM_HASH_SLOTS) -> Column:
    """Hash a feature name to a slot from 0 to ``num_slots`` - 1."""
    return pmod(hash_feature_name(name), num_slots)
